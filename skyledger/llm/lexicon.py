"""Per-language lexicons of frequent words, built from all labelled texts and used as features.

A lexicon feature encodes only a language and the word's frequency band in that language. Words
with the same feature share a weight, so the model generalizes to words outside the training sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col

from skyledger.llm.expressions import nested_literal
from skyledger.llm.words import Bags, slice_by_bytes, split_words
from skyledger.workspace import temporary_tables

# Boundaries between frequency bands, as relative word frequencies within a language.
_BAND_EDGES = (1e-4, 1e-3, 1e-2)
NUM_FREQUENCY_BANDS = len(_BAND_EDGES) + 1

_MAX_WORD_LENGTH = 64


@dataclass(frozen=True)
class Lexicon:
    """Maps normalized ``words`` to ``entries``: ``language_index * NUM_FREQUENCY_BANDS + band``."""

    words: pa.Array
    entries: Bags

    def look_up(self, words: pa.Array) -> Bags:
        """Return the entries for each word's normalized form, empty if it is out of vocabulary."""
        indices = pc.index_in(_normalize_words(words), self.words)
        matched_entries = self.entries.take(indices.drop_null().to_numpy())
        sizes = np.zeros(len(words), np.int64)
        sizes[indices.is_valid().to_numpy(zero_copy_only=False)] = matched_entries.sizes
        return Bags.of_sizes(matched_entries.items, sizes)


def build_lexicon(texts: DataFrame, languages: list[str], most: int) -> Lexicon:
    """Build a lexicon of each language's words with a relative frequency of at least ``1 / most``.

    This caps each language at ``most`` entries. ``texts`` must have a ``label`` column and a
    non-null ``text`` column. Every text whose label is in ``languages`` is counted in full.
    """
    language_index = (
        array_position(nested_literal(languages, "array<string>"), col("label")) - 1
    )
    labelled = texts.select(language_index.alias("language"), "text").where(
        "language >= 0"
    )
    with temporary_tables(texts.sparkSession) as materialize_temp:
        word_counts = materialize_temp(
            labelled.mapInArrow(
                _count_words, "language bigint, word string, uses bigint"
            )
            .groupBy("language", "word")
            .agg(F.sum("uses").alias("uses"))
        )
        totals = dict(word_counts.groupBy("language").sum("uses").collect())
        totals_array = nested_literal(
            [totals.get(i) for i in range(len(languages))], "array<bigint>"
        )
        frequent_words = (
            word_counts.withColumn("total", totals_array[col("language")])
            .where(col("uses") * most >= col("total"))
            .selectExpr("word", "language", "uses / total AS share")
            .toArrow()
            .sort_by([("word", "ascending"), ("language", "ascending")])
        )
    words, sizes = frequent_words["word"].combine_chunks().value_counts().flatten()
    bands = np.digitize(frequent_words["share"].to_numpy(), _BAND_EDGES)
    entries = frequent_words["language"].to_numpy() * NUM_FREQUENCY_BANDS + bands
    return Lexicon(words, Bags.of_sizes(entries.astype(np.int32), sizes.to_numpy()))


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase the words and strip leading and trailing punctuation and digits."""
    return pc.replace_substring_regex(
        pc.utf8_lower(words), r"^[^\pL\pM]+|[^\pL\pM]+$", ""
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            words, vocab = split_words(batch["text"][chunk])
            languages = np.repeat(batch["language"][chunk].to_numpy(), words.sizes)
            packed_keys, counts = pc.value_counts(
                languages << 32 | words.items
            ).flatten()
            language_ids, word_ids = np.divmod(packed_keys.to_numpy(), 1 << 32)
            normalized_words = _normalize_words(vocab).take(word_ids)
            lengths = pc.utf8_length(normalized_words).to_numpy()
            word_counts = pa.record_batch(
                {"language": language_ids, "word": normalized_words, "uses": counts}
            )
            yield word_counts.filter((lengths > 0) & (lengths <= _MAX_WORD_LENGTH))
