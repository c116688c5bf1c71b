"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's score for a language is the sum of the weights of its affixes, character n-grams and
lexicon entries. Learned transition weights couple adjacent words, so the model detects language
switches within a text without switching on a single ambiguous word.

Labels are only available at the document level, so the CRF is trained on synthetic code-switched
sequences built by concatenating runs of words from the labelled texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
)

from skyledger.llm.crf import forward_backward
from skyledger.llm.expressions import clean_text
from skyledger.llm.lexicon import NUM_FREQUENCY_BANDS, Lexicon, build_lexicon
from skyledger.llm.sampling import balanced_sample
from skyledger.llm.words import (
    SLICE_BYTES,
    Bags,
    concat_ranges,
    slice_by_bytes,
    split_words,
    subword_features,
)

UNDETERMINED = "und"

# With word boundary markers, these n-grams cover prefixes and suffixes of up to three letters.
_NGRAM_LENGTHS = range(1, 5)
_FEATURE_BITS = 18
# Lexicon feature indices start after the hashed features.
_HASHED_FEATURES = 1 << _FEATURE_BITS

_TRAINING_STEPS = 250
_CHAINS_PER_STEP = 96
_RUNS_PER_CHAIN = 2
_MAX_RUN_LENGTH = 24
_LEARNING_RATE = 0.1
# Higher rates, because one lexicon or transition weight competes with about 30 n-grams per word.
_LEXICON_LEARNING_RATE = 0.5
_TRANSITION_LEARNING_RATE = 1.0

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start:int,n_words:int,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: one row of ``weights`` per language and a square ``transitions`` matrix."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: Bags) -> np.ndarray:
        """Return emission scores, with one row per word and one column per language."""
        return np.column_stack(
            [features.sums(row[features.items]) for row in self.weights]
        )

    def label(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language, its expected fraction of the words, and language spans."""
        words, vocab = split_words(texts)
        features = subword_features(vocab, _NGRAM_LENGTHS, _FEATURE_BITS)
        lexicon_features = _lexicon_features(vocab, self.lexicon)
        scores = (self.scores(features) + self.scores(lexicon_features))[words.items]
        marginals, _ = forward_backward(scores, words.sizes, self.transitions)

        has_letter = (features.sizes > 0)[words.items]
        expected_counts = words.sums(marginals * has_letter[:, None])
        word_counts = expected_counts.sum(axis=1)
        label_names = pa.array([*self.languages, UNDETERMINED])
        predictions = np.where(
            word_counts > 0, expected_counts.argmax(axis=1), len(self.languages)
        )
        word_fraction = expected_counts.max(axis=1) / np.maximum(word_counts, 1e-300)
        spans = _labels_to_spans(
            Bags(marginals.argmax(axis=1), words.offsets), word_counts > 0, label_names
        )
        return pa.StructArray.from_arrays(
            [label_names.take(predictions), word_fraction, spans],
            ["lang_pred", "score", "spans"],
        )


def fit_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    *,
    max_rows: int = 6000,
    passage_chars: int = 1500,
    lexicon_words: int = 50_000,
    seed: int = 0,
) -> LanguageModel | None:
    """Fit the model on one random passage from each of up to ``max_rows`` labelled texts.

    The lexicon is built from all labelled texts, with at most ``lexicon_words`` words per language.

    Rows with no language label or no letters are ignored. Returns None if no usable rows remain.
    The id column is only used for sampling.
    """
    texts = docs.select(
        col(id_column).alias("id"),
        col(lang).cast("string").alias("label"),
        clean_text(text).alias("text"),
    )
    full_text = col("text")
    start = (
        pmod(F.hash(full_text), greatest(length(full_text) - passage_chars + 1, lit(1)))
        + 1
    )
    passage = substring(full_text, start, passage_chars)
    passages = texts.select("id", "label", passage.alias("passage"))
    sample = balanced_sample(passages, max_rows, seed).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("passage", "ascending")])

    words, vocab = split_words(sample["passage"].combine_chunks())
    features = subword_features(vocab, _NGRAM_LENGTHS, _FEATURE_BITS)
    words = words.where((features.sizes > 0)[words.items])
    nonempty_rows = np.flatnonzero(words.sizes)
    if not len(nonempty_rows):
        return None
    labels = sample["label"].combine_chunks().take(nonempty_rows).dictionary_encode()
    languages = labels.dictionary.to_pylist()
    lexicon = build_lexicon(texts, languages, lexicon_words)
    features = features.extended(_lexicon_features(vocab, lexicon))
    return _train(
        words.take(nonempty_rows),
        labels.indices.to_numpy(),
        features,
        languages,
        lexicon,
        seed,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` columns, computed from the full text.

    ``lang_pred`` is the language with the highest expected fraction of the words, with ties broken
    by name, and ``score`` is that fraction. A span is a run of words in one language; ``start`` is
    a zero-based index into the whitespace-separated words.

    Texts that are null or have no letters, or all texts if ``model`` is None, get ``und`` with
    score 0 and no spans. All rows are preserved, including duplicates. Existing columns with the
    three output names are overwritten.
    """
    if model is None:
        prediction = struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{_RESULT_SCHEMA}>"
        )
    else:
        # Intermediate arrays grow with the number of languages, so shrink the slices to match.
        slice_bytes = SLICE_BYTES * 8 // max(len(model.languages), 8)

        @arrow_udf(_RESULT_SCHEMA)
        def label_words(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    model.label(texts[chunk])
                    for chunk in slice_by_bytes(texts, slice_bytes)
                ]
            )

        prediction = label_words(clean_text(text))
    return docs.withColumns(
        {
            "lang_pred": prediction.lang_pred,
            "score": prediction.score,
            "lang_spans": prediction.spans,
        }
    )


def _lexicon_features(words: pa.Array, lexicon: Lexicon) -> Bags:
    entries = lexicon.look_up(words)
    return Bags(entries.items + _HASHED_FEATURES, entries.offsets)


def _train(
    passages: Bags,
    labels: np.ndarray,
    features: Bags,
    languages: list[str],
    lexicon: Lexicon,
    seed: int,
) -> LanguageModel:
    """Maximize the conditional likelihood of synthetic code-switched sequences with AdaGrad."""
    rng = np.random.default_rng(seed)
    num_languages = len(languages)
    weights = np.zeros(
        (num_languages, _HASHED_FEATURES + num_languages * NUM_FREQUENCY_BANDS),
        np.float32,
    )
    model = LanguageModel(
        languages, lexicon, weights, np.zeros((num_languages, num_languages))
    )
    weight_grad_sq = np.ones_like(weights)
    transition_grad_sq = np.ones((num_languages, num_languages))
    for _ in range(_TRAINING_STEPS):
        passage_ids = rng.integers(
            len(passages), size=_CHAINS_PER_STEP * _RUNS_PER_CHAIN
        )
        passage_lengths = passages.sizes[passage_ids]
        run_lengths = np.minimum(
            rng.integers(_MAX_RUN_LENGTH, size=len(passage_ids)) + 1, passage_lengths
        )
        starts = passages.offsets[passage_ids] + rng.integers(
            passage_lengths - run_lengths + 1
        )
        batch_features = features.take(
            passages.items[concat_ranges(starts, run_lengths)]
        )
        chain_lengths = run_lengths.reshape(-1, _RUNS_PER_CHAIN).sum(axis=1)
        targets = np.eye(num_languages)[np.repeat(labels[passage_ids], run_lengths)]

        marginals, expected_transitions = forward_backward(
            model.scores(batch_features), chain_lengths, model.transitions
        )
        feature_ids, inverse = np.unique(batch_features.items, return_inverse=True)
        errors = (targets - marginals)[batch_features.owners]
        gradient = np.stack([np.bincount(inverse, error) for error in errors.T])
        weight_grad_sq[:, feature_ids] += gradient**2
        learning_rates = np.where(
            feature_ids < _HASHED_FEATURES, _LEARNING_RATE, _LEXICON_LEARNING_RATE
        )
        weights[:, feature_ids] += (
            learning_rates * gradient / np.sqrt(weight_grad_sq[:, feature_ids])
        )

        successor_idx = np.flatnonzero(
            concat_ranges(np.zeros_like(chain_lengths), chain_lengths)
        )
        gradient = (
            targets[successor_idx - 1].T @ targets[successor_idx] - expected_transitions
        )
        transition_grad_sq += gradient**2
        model.transitions[:] += (
            _TRANSITION_LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
        )
    return model


def _labels_to_spans(
    labels: Bags, text_mask: np.ndarray, label_names: pa.Array
) -> pa.ListArray:
    """Run-length encode word labels into spans. Texts outside ``text_mask`` get no spans."""
    positions = concat_ranges(np.zeros_like(labels.sizes), labels.sizes)
    is_span_start = (positions == 0) | (np.diff(labels.items, prepend=-1) != 0)
    span_starts = Bags(np.arange(len(positions)), labels.offsets).where(is_span_start)
    span_lengths = np.diff(span_starts.items, append=len(positions))
    span_mask = text_mask[span_starts.owners]
    selected_starts = span_starts.where(span_mask)
    fields = {
        "start": positions[selected_starts.items].astype(np.int32),
        "n_words": span_lengths[span_mask].astype(np.int32),
        "lang": label_names.take(labels.items[selected_starts.items]),
    }
    return selected_starts.to_arrow(
        pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
