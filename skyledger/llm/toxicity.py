"""Toxicity scoring with a bag of subword embeddings (based on Joulin et al., 2017).

A word's vector is the sum of its character n-gram vectors, so an unseen misspelling shares most of
them with the original word. A text's vector is the mean of its word vectors, and a linear softmax
layer maps it to a probability. The embeddings and the layer are trained jointly.

Every n-gram in the labelled sample gets a vector; the hash table size bounds the model size.
Training keeps the sample's vocabulary in memory, and streams the texts and the words' n-grams in
batches from temporary files. The embeddings, up to 256 MB, are likewise built and applied one
block at a time.
"""

import pickle
import weakref
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from io import SEEK_END
from tempfile import TemporaryFile
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from skyledger.llm.expressions import clean_text
from skyledger.llm.sampling import balanced_sample
from skyledger.llm.words import (
    SLICE_BYTES,
    Bags,
    slice_by_bytes,
    split_words,
    subword_features,
)
from skyledger.workspace import materialize_with_metric

_NGRAM_LENGTHS = range(3, 9)
_HASH_BITS = 22
_DIMENSIONS = 16
_BLOCK_ROWS = 1 << 16
# Added to each text's word count when averaging, so that one word can't dominate a very short text.
_PADDING_WORDS = 30

_EPOCHS = 200
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 3e-5
# Training stops once the norm of the gradient outside the current subspace falls below this.
_TOLERANCE = 0.05 * _WEIGHT_DECAY


@dataclass(frozen=True)
class ToxicityModel:
    """A linear layer and one embedding per hashed n-gram in ``subwords``, stored in row ``blocks``.

    A fitted model reads its blocks from a temporary file, which is deleted when the model is
    garbage collected.
    """

    subwords: np.ndarray
    blocks: Iterable[np.ndarray]
    layer: np.ndarray
    bias: np.ndarray

    @property
    def embeddings(self) -> np.ndarray:
        """The full embedding matrix, concatenated from all blocks. Not needed for scoring."""
        return np.concatenate(list(self.blocks))

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Return the contributions of each subword and of the bias to the log odds of toxicity."""
        # The layer is linear, so it is applied to the embeddings once instead of to every mean.
        contrast = self.layer[:, 1] - self.layer[:, 0]
        weights = [block @ contrast.astype(block.dtype) for block in self.blocks]
        return np.concatenate(weights), self.bias[1] - self.bias[0]


class _DiskBackedList:
    """A list backed by a temporary file and read one entry at a time. Pickling includes the entries."""

    def __init__(self, entries: Iterable[Any] = ()):
        self.file, self.starts = TemporaryFile(), []
        self.close = weakref.finalize(self, self.file.close)
        self.lock = Lock()
        self.extend(entries)

    def append(self, entry: Any) -> None:
        self.starts.append(self.file.seek(0, SEEK_END))
        pickle.dump(entry, self.file, pickle.HIGHEST_PROTOCOL)

    def extend(self, entries: Iterable[Any]) -> None:
        for entry in entries:
            self.append(entry)

    def read(self, start: int = 0, step: int = 1) -> Iterator[Any]:
        for offset in self.starts[start::step]:
            # Threads scoring with the same model share the file position.
            with self.lock:
                self.file.seek(offset)
                entry = pickle.load(self.file)
            yield entry

    def __iter__(self) -> Iterator[Any]:
        return self.read()

    def __reduce__(self):
        return _DiskBackedList, (), None, self.read()


class _TrainingSample:
    """Batched training data: texts as bags of words, and the vocabulary as bags of n-grams."""

    def __init__(
        self,
        rows: Iterable[tuple[str, int]],
        texts: _DiskBackedList,
        features: _DiskBackedList,
    ):
        self.texts, self.features = texts, features
        vocabulary = pa.array([], pa.large_string())
        classes = []
        for batch, labels in _batches(rows):
            words, batch_vocab = split_words(batch)
            positions = pc.index_in(vocabulary, batch_vocab).fill_null(-1).to_numpy()
            word_ids = np.full(len(batch_vocab), -1, np.int32)
            word_ids[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
            new_indices = np.flatnonzero(word_ids < 0)
            word_ids[new_indices] = len(vocabulary) + np.arange(len(new_indices))
            vocabulary = pa.concat_arrays([vocabulary, batch_vocab.take(new_indices)])
            chunk = slice(len(classes), len(classes) + len(labels))
            texts.append((chunk, Bags(word_ids[words.items], words.offsets)))
            classes += labels
            # Arrow's pool would retain the memory of earlier vocabulary arrays, which NumPy can't reuse.
            pa.default_memory_pool().release_unused()
        features.extend(_word_features(vocabulary))
        self.classes = np.array(classes)
        self.vocabulary_size = len(vocabulary)

    def means(self, hash_table: np.ndarray) -> np.ndarray:
        """Sum the n-gram values of each word, then return the mean over the words of each text."""
        word_values = _sum_per_word(self.features, hash_table)
        return np.concatenate(
            [_mean_per_text(words, word_values) for _, words in self.texts]
        )

    def spread(self, text_values: np.ndarray, hash_table: np.ndarray) -> None:
        """Backpropagate per-text values into ``hash_table``, in place: the transpose of :meth:`means`."""
        word_values = np.zeros(self.vocabulary_size)
        hash_table.fill(0)
        for chunk, words in self.texts:
            contributions = text_values[chunk] / (words.sizes + _PADDING_WORDS)
            np.add.at(word_values, words.items, np.repeat(contributions, words.sizes))
        for chunk, features in self.features:
            contributions = word_values[chunk].astype(np.float32)
            np.add.at(
                hash_table, features.items, np.repeat(contributions, features.sizes)
            )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    *,
    max_rows: int = 16_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the full texts of at most ``max_rows`` ids labelled 0 or 1 in ``labels``.

    Both classes are weighted equally. Other labels are ignored, an id with both labels counts as
    toxic, and rows are deduplicated by id. If only one class is present, the model always predicts
    that class; if neither is, it always predicts clean.
    """
    labels_df = (
        labels.select(col(id_column).alias("id"), col(label).cast("int").alias("label"))
        .where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts_df = docs.select(col(id_column).alias("id"), clean_text(text).alias("text"))
    sampled_labels_df = broadcast(balanced_sample(labels_df, max_rows, seed))
    sample_df, (num_clean, num_toxic, total_bytes) = materialize_with_metric(
        texts_df.join(sampled_labels_df, "id").dropDuplicates(["id"]),
        "struct(count_if(label = 0), count_if(label = 1), sum(octet_length(text)))",
    )
    if not num_clean or not num_toxic:
        bias = np.log([num_clean + 1.0, num_toxic + 0.5])
        return ToxicityModel(
            np.zeros(0, int), [np.zeros((0, 1))], np.zeros((1, 2)), bias
        )
    subwords, polarity = _compute_subword_polarity(sample_df, num_clean, num_toxic)
    # The driver fetches whole partitions, so keep them small. Sorting makes the fit reproducible.
    train_df = sample_df.repartition(
        total_bytes // (2 * SLICE_BYTES) + 1, "id"
    ).sortWithinPartitions("id")
    return _fit(
        train_df.select("text", "label").toLocalIterator(), subwords, polarity, seed
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed from all words of each text.

    A null or empty text is scored from the bias alone. All rows, including duplicates, and all
    columns are preserved; an existing ``toxicity`` column is overwritten.
    """
    return docs.withColumn("toxicity", _make_scorer(model)(clean_text(text)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose :func:`score_toxicity` score is below ``threshold``, unmodified."""
    return docs.where(_make_scorer(model)(clean_text(text)) < threshold)


def _make_scorer(model: ToxicityModel):
    subwords, (weights, bias) = model.subwords, model.log_odds()

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        hash_table = np.zeros(1 << _HASH_BITS, np.float32)
        means = []
        hash_table[subwords] = weights
        for chunk in slice_by_bytes(texts):
            words, vocabulary = split_words(texts[chunk])
            means.append(
                _mean_per_text(
                    words, _sum_per_word(_word_features(vocabulary), hash_table)
                )
            )
        return pa.array(_sigmoid(np.concatenate(means) + bias))

    return toxicity


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _word_features(vocabulary: pa.Array) -> Iterator[tuple[slice, Bags]]:
    # Use smaller slices: distinct words yield far more n-grams per byte than texts, where words repeat.
    for chunk in slice_by_bytes(vocabulary, SLICE_BYTES // 32):
        yield chunk, subword_features(vocabulary[chunk], _NGRAM_LENGTHS, _HASH_BITS)


def _sum_per_word(
    features: Iterable[tuple[slice, Bags]], hash_table: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [bags.sums(hash_table.take(bags.items)) for _, bags in features]
    )


def _mean_per_text(words: Bags, word_values: np.ndarray) -> np.ndarray:
    return words.sums(word_values.take(words.items), np.float64) / (
        words.sizes + _PADDING_WORDS
    )


def _compute_subword_polarity(
    sample_df: DataFrame, num_clean: int, num_toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's n-grams and their polarity: how class-specific each is, from 0 to 1.

    N-grams with higher polarity get less weight decay. Toxic texts are rare, so without this the
    model would overfit to their neutral words as well as learning the abusive ones.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                words, vocabulary = split_words(batch["text"][chunk])
                features = subword_features(vocabulary, _NGRAM_LENGTHS, _HASH_BITS)
                for label, word_ids in zip(batch["label"][chunk].to_pylist(), words):
                    doc_counts[label, features.take(word_ids).items] += 1
        seen = np.flatnonzero(doc_counts.any(axis=0))
        yield pa.record_batch(
            [seen, *doc_counts[:, seen]], names=["subword", "clean", "toxic"]
        )

    smoothing = 2 / (num_clean + num_toxic)
    log_ratios = (
        sample_df.mapInArrow(
            count_doc_frequencies, "subword bigint, clean int, toxic int"
        )
        .groupBy("subword")
        .agg(
            (F.sum("clean") / num_clean + smoothing).alias("clean"),
            (F.sum("toxic") / num_toxic + smoothing).alias("toxic"),
        )
        .selectExpr("int(subword) AS subword", "float(ln(toxic / clean)) AS log_ratio")
        .toArrow()
    )
    # Every polarity is positive, so the table's nonzero indices are the n-grams in sorted order.
    hash_table = np.zeros(1 << _HASH_BITS, np.float32)
    for batch in log_ratios.to_batches():
        hash_table[batch["subword"].to_numpy()] = (
            batch["log_ratio"].to_numpy() ** 2 + 1e-6
        )
    subwords = np.flatnonzero(hash_table).astype(np.int32)
    return subwords, hash_table[subwords] / hash_table.max()


def _batches(rows: Iterable[tuple[str, int]]) -> Iterator[tuple[pa.Array, list[int]]]:
    """Yield texts and their labels in batches of about ``SLICE_BYTES``, never splitting a text."""
    texts, labels, batch_bytes = [], [], 0
    for text, label in rows:
        if batch_bytes >= SLICE_BYTES:
            yield pa.array(texts, pa.large_string()), labels
            texts, labels, batch_bytes = [], [], 0
        texts.append(text)
        labels.append(label)
        batch_bytes += len(text.encode())
    yield pa.array(texts, pa.large_string()), labels


def _fit(
    rows: Iterable[tuple[str, int]],
    subwords: np.ndarray,
    polarity: np.ndarray,
    seed: int,
) -> ToxicityModel:
    """Fit a model on labelled texts that include both classes. ``rows`` is iterated only once."""
    with closing(_DiskBackedList()) as directions:
        with closing(_DiskBackedList()) as texts, closing(
            _DiskBackedList()
        ) as features:
            sample = _TrainingSample(rows, texts, features)
            coefficients, layer, bias = _train(
                sample, subwords, polarity, directions, seed
            )
        blocks = _DiskBackedList(_embedding_blocks(subwords, directions, coefficients))
    return ToxicityModel(subwords, blocks, layer, bias)


def _blocks(values: np.ndarray) -> list[np.ndarray]:
    """Split into one or more views of ``_BLOCK_ROWS`` rows; the last also includes the remainder."""
    return np.split(
        values, range(_BLOCK_ROWS, len(values) - _BLOCK_ROWS + 1, _BLOCK_ROWS)
    )


def _embedding_blocks(
    subwords: np.ndarray, directions: _DiskBackedList, coefficients: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each block's embeddings: the sum of the directions times their coefficient vectors."""
    blocks = _blocks(subwords)
    for i, block in enumerate(blocks):
        embeddings = np.zeros((len(block), _DIMENSIONS), np.float32, order="F")
        for direction, vector in zip(
            directions.read(i, len(blocks)), coefficients.tolist()
        ):
            for column, value in zip(embeddings.T, vector):
                column += value * direction
        yield embeddings


def _train(
    sample: _TrainingSample,
    subwords: np.ndarray,
    polarity: np.ndarray,
    directions: _DiskBackedList,
    seed: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Populate ``directions`` in blocks, and return their coefficients, the layer and the bias.

    Uses sequential subspace optimization (Narkiss and Zibulevsky, 2005). A direction has one value
    per n-gram, and the embeddings are the sum of the directions times their coefficient vectors.
    Each pass over the sample adds the component of the gradient that the directions don't span yet,
    then optimizes all coefficients without rereading the texts. The directions are orthonormal when
    weighted by ``1 / polarity``, so weight decay on the coefficients regularizes each embedding in
    inverse proportion to its polarity.
    """
    layer = np.random.default_rng(seed).normal(scale=0.5, size=(_DIMENSIONS, 2))
    coefficients = np.zeros((0, _DIMENSIONS))
    bias = np.zeros(2)
    labels = sample.classes
    sample_weights = 0.5 / np.bincount(labels)[labels]
    errors = (0.5 - labels) * sample_weights
    # Per direction and text: the residual backpropagated to build the direction, and the
    # direction's mean over the text.
    residuals = means = np.zeros((0, len(labels)))
    hash_table = np.empty(1 << _HASH_BITS, np.float32)
    while len(coefficients) < len(labels):
        residual = errors - (means @ errors) @ residuals
        residual -= (means @ residual) @ residuals
        sample.spread(residual, hash_table)
        gradient = hash_table[subwords]
        norm = np.sqrt(np.sum(polarity * gradient * gradient))
        if norm < _TOLERANCE:
            break
        gradient *= polarity
        gradient /= norm
        hash_table[subwords] = gradient
        directions.extend(_blocks(gradient))
        residuals = np.vstack([residuals, residual / norm])
        means = np.vstack([means, sample.means(hash_table)])
        coefficients = np.vstack([coefficients, np.zeros(_DIMENSIONS)])
        errors = _optimize_with_adam(
            coefficients, layer, bias, means, labels, sample_weights
        )
    return coefficients, layer, bias


def _optimize_with_adam(
    coefficients: np.ndarray,
    layer: np.ndarray,
    bias: np.ndarray,
    means: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Minimize cross-entropy in place with full-batch Adam, and return the weighted per-text errors."""
    parameters = coefficients, layer, bias
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    # The two classes' errors differ only in sign, so only one has to be summed.
    signs = np.array([-1, 1])
    for epoch in range(1, _EPOCHS + 1):
        log_odds = np.einsum("d,dt", coefficients @ layer @ signs, means) + bias @ signs
        errors = (_sigmoid(log_odds) - labels) * sample_weights
        direction_grads = np.outer(np.einsum("dt,t", means, errors), signs)
        gradients = (
            direction_grads @ layer.T + _WEIGHT_DECAY * coefficients,
            coefficients.T @ direction_grads + _WEIGHT_DECAY * layer,
            errors.sum() * signs,
        )
        step_size = _LEARNING_RATE * np.sqrt(1 - 0.99**epoch) / (1 - 0.9**epoch)
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
    return errors
