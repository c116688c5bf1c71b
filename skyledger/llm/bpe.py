"""Byte-level BPE encoding and decoding using Spark's higher-order functions.

A word is encoded by applying merges to its bytes in rank order, with the ranks in a literal map.
The most frequent words, which cover most of a corpus, are encoded once into a bounded lookup table.
An Arrow UDF pre-tokenizes each text and looks up its words; rare words are encoded inline, so the
texts are never shuffled.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    flatten,
    get,
    greatest,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from skyledger.llm.bpe_words import build_char_class_table, pretokenize
from skyledger.llm.expressions import (
    clean_text,
    nested_literal,
    let,
    hide_literal_from_plan,
)
from skyledger.llm.words import Bags, slice_by_bytes

# Arrow rehashes the lookup table for each slice of texts, so use large slices to amortize the cost.
_SLICE_BYTES = 4 << 20
_WORDS_PER_TASK = 1 << 16

# During merging, each token is packed into one integer. From high to low bits: the rank of its merge
# with the next token, its position in the word, and its id. A word's minimum value is therefore the
# next merge, with ties going to the leftmost pair.
_ID_BITS, _RANK_SHIFT = 20, 43
_NO_ID = (1 << _ID_BITS) - 1
_POSITION_AND_ID_MASK = (1 << _RANK_SHIFT) - 1
# Spark map lookups are linear scans, so the rank map is split into a prime number of hash buckets.
_RANK_BUCKETS = 32749
# Long words are encoded in chunks of this many bytes. Each chunk carries over a few tokens from the
# previous one; the word is retried with a larger carryover if a merge extends further back.
_CHUNK_BYTES = 128
_CARRYOVER_TOKEN_COUNTS = [4, 12, 36]


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from byte sequences to merge ranks, which also serve as token ids."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if (
            any(bytes([byte]) not in self.ranks for byte in range(256))
            or self.size > _NO_ID
        ):
            raise ValueError(
                f"A vocabulary needs a rank for every byte, and all below {_NO_ID}"
            )

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def size(self) -> int:
        return max(self.ranks.values()) + 1


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    *,
    common_words: int = 500_000,
    sample_docs: int = 60_000,
) -> DataFrame:
    """Add a ``token_ids`` column encoding each text, without truncation or special tokens.

    All rows and columns are preserved, including duplicate rows; an existing ``token_ids`` column
    is overwritten. A null or empty text has no tokens. Equal pairs in a word merge leftmost first.

    The ``common_words`` most frequent words in a sample of about ``sample_docs`` texts are
    precomputed. Both limits affect only performance.
    """
    char_classes = build_char_class_table()
    sample = docs.sample(min(1.0, sample_docs / max(docs.count(), 1)), seed=0)
    word_counts = _count_words(
        sample.select(clean_text(text_column).alias("text")), char_classes
    )
    lookup_table = _precompute_frequent_words(word_counts, vocabulary, common_words)

    @arrow_udf("array<struct<rare:binary,ids:array<int>>>")
    def look_up(texts: pa.Array) -> pa.Array:
        word_batches = (
            pretokenize(texts[rows], char_classes)
            for rows in slice_by_bytes(texts, _SLICE_BYTES)
        )
        return pa.concat_arrays(
            [_split_into_runs(words, lookup_table) for words in word_batches]
        )

    runs = col("token_ids")
    nested_ids = zip_with(
        encode_words(runs.rare, vocabulary),
        runs.ids,
        lambda rare_ids, cached_ids: array(coalesce(rare_ids, array()), cached_ids),
    )
    docs_with_runs = docs.withColumn("token_ids", look_up(clean_text(text_column)))
    return docs_with_runs.withColumn("token_ids", flatten(flatten(nested_ids)))


def encode_words(words: Column, vocabulary: Vocabulary) -> Column:
    """Encode an array of non-empty byte strings into token ids per word; null stays null."""
    ids_by_byte = [*(vocabulary.ranks[bytes([byte])] for byte in range(256)), _NO_ID]
    byte_ids = nested_literal(ids_by_byte, "array<bigint>")

    def encode_all(word_array: Column) -> Column:
        rank_map = hide_literal_from_plan(_build_merge_ranks(vocabulary), word_array)
        return let(
            rank_map,
            lambda ranks: transform(word_array, _BpeMerger(ranks, byte_ids).encode),
        )

    return let(words, encode_all)


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null array gives null; null and unknown ids are skipped."""
    by_id = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    token_bytes = nested_literal(
        [by_id.get(rank) for rank in range(vocabulary.size)], "array<binary>"
    )
    # array_join only accepts strings. Casting between string and binary preserves the bytes.
    token_strings = hide_literal_from_plan(token_bytes.cast("array<string>"), token_ids)
    decoded = let(
        token_strings, lambda table: transform(token_ids, lambda i: get(table, i))
    )
    return array_join(decoded, "").cast("binary")


def _build_merge_ranks(vocabulary: Vocabulary) -> Column:
    """Build a bucketed literal map from each mergeable id pair to the merged token's rank."""
    ranks = vocabulary.ranks
    buckets = [{} for _ in range(_RANK_BUCKETS)]
    for token, rank in ranks.items():
        for split in range(1, len(token)):
            if token[:split] in ranks and token[split:] in ranks:
                pair = ranks[token[:split]] << _ID_BITS | ranks[token[split:]]
                buckets[pair % _RANK_BUCKETS][pair] = rank
    return nested_literal(buckets, "array<map<string,bigint>>").cast(
        "array<map<bigint,bigint>>"
    )


@dataclass(frozen=True)
class _BpeMerger:
    """Builds BPE merge expressions that share one binding of the literal lookup tables."""

    ranks: Column
    byte_ids: Column

    def encode(self, word: Column) -> Column:
        chunked_ids = aggregate(
            lit(_CARRYOVER_TOKEN_COUNTS),
            lit(None).cast("array<int>"),
            lambda ids, carryover: coalesce(ids, self._fold_in_chunks(word, carryover)),
        )
        return coalesce(
            when(length(word) > _CHUNK_BYTES, chunked_ids),
            _extract_token_ids(self._fold(word)),
        )

    def _fold(self, word: Column) -> Column:
        """Merge the lowest-ranked pair until none remains, between two unmergeable sentinels."""
        sentinel = lit(chr(256))
        byte_chars = F.split(
            concat(sentinel, F.decode(word, "ISO-8859-1"), sentinel), ""
        )

        def merge_best_pair(tokens: Column, _: Column) -> Column:
            min_index = array_position(tokens, array_min(tokens)).cast("int") - 1
            return let(
                min_index,
                lambda i: when(i == 0, tokens).otherwise(self._merge(tokens, i)),
            )

        def merge_all(ids: Column) -> Column:
            def pack_token(token_id: Column, position: Column) -> Column:
                packed = shiftleft(position.cast("bigint"), _ID_BITS).bitwiseOR(
                    token_id
                )
                return self._ranked(packed, token_id, get(ids, position + 1))

            steps = array_repeat(lit(0), F.size(ids) - 3)
            return aggregate(steps, transform(ids, pack_token), merge_best_pair)

        return let(
            transform(byte_chars, lambda byte: self.byte_ids[F.ascii(byte)]), merge_all
        )

    def _merge(self, tokens: Column, merge_index: Column) -> Column:
        """Merge the token at ``merge_index`` with the next one and rank the two resulting pairs."""
        merged_id = shiftright(tokens[merge_index], _RANK_SHIFT)

        def update_token(token: Column, index: Column) -> Column:
            packed = token.bitwiseAND(_POSITION_AND_ID_MASK ^ _NO_ID).bitwiseOR(
                merged_id
            )
            merged = self._ranked(
                packed, merged_id, tokens[merge_index + 2].bitwiseAND(_NO_ID)
            )
            left = self._ranked(
                token.bitwiseAND(_POSITION_AND_ID_MASK),
                token.bitwiseAND(_NO_ID),
                merged_id,
            )
            updated = when(index > merge_index, token).when(
                index == merge_index, merged
            )
            return updated.when(index == merge_index - 1, left).otherwise(token)

        return transform(array_remove(tokens, tokens[merge_index + 1]), update_token)

    def _ranked(self, token: Column, token_id: Column, next_id: Column) -> Column:
        pair = shiftleft(token_id, _ID_BITS).bitwiseOR(next_id)
        rank = coalesce(self.ranks[pair % _RANK_BUCKETS][pair], lit(_NO_ID))
        return shiftleft(rank, _RANK_SHIFT).bitwiseOR(token)

    def _fold_in_chunks(self, word: Column, carryover: Column) -> Column:
        """Run :meth:`_fold` in chunks to avoid its quadratic cost; return null if chunks disagree.

        A token sequence is a word's encoding if and only if every adjacent pair is the encoding of
        its own bytes. This holds across chunks if the first carried-over token is unchanged.
        """

        def encode_chunk(state: Column, end: Column) -> Column:
            def update_state(tokens: Column) -> Column:
                ids = _extract_token_ids(tokens)
                num_final = greatest(F.size(tokens) - 2 - carryover, lit(0))
                is_consistent = (state.start == 1) | (get(state.carried, 0) == ids[0])
                final_ids = concat(state.done, array(F.slice(ids, 1, num_final)))
                position = shiftright(
                    tokens[num_final + 1].bitwiseAND(_POSITION_AND_ID_MASK), _ID_BITS
                )
                return struct(
                    when(is_consistent, final_ids).alias("done"),
                    F.slice(ids, num_final + 1, carryover).alias("carried"),
                    (state.start + position - 1).cast("int").alias("start"),
                )

            return let(
                self._fold(substring(word, state.start, end - state.start + 1)),
                update_state,
            )

        state_type = "struct<done:array<array<int>>,carried:array<int>,start:int>"
        chunk_size = lit(_CHUNK_BYTES)
        return aggregate(
            sequence(chunk_size, length(word) + chunk_size - 1, chunk_size),
            struct(array(), array(), lit(1)).cast(state_type),
            encode_chunk,
            lambda state: concat(flatten(state.done), state.carried),
        )


def _extract_token_ids(tokens: Column) -> Column:
    ids = transform(tokens, lambda token: token.bitwiseAND(_NO_ID).cast("int"))
    return array_remove(ids, _NO_ID)


def _count_words(texts: DataFrame, char_classes: np.ndarray) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
                counts = (
                    pretokenize(batch["text"][rows], char_classes)
                    .flatten()
                    .value_counts()
                )
                yield pa.record_batch(counts.flatten(), names=["word", "uses"])

    partial_counts = texts.mapInArrow(count_words, "word binary, uses bigint")
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _precompute_frequent_words(
    word_counts: DataFrame, vocabulary: Vocabulary, max_words: int
) -> pa.Table:
    """Build a ``word`` to ``ids`` table: single-token vocabulary entries, then frequent words."""
    encoded_words = (
        word_counts.where(length("word") <= _CHUNK_BYTES)
        .orderBy(desc("uses"), length("word"))
        .limit(max_words)
        .repartition(max_words // _WORDS_PER_TASK + 1)
        .select("word", encode_words(array("word"), vocabulary)[0].alias("ids"))
        .toArrow()
    )
    schema = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})
    vocab_columns = [
        list(vocabulary.ranks),
        [[rank] for rank in vocabulary.ranks.values()],
    ]
    return pa.concat_tables(
        [pa.table(vocab_columns, schema), encoded_words.cast(schema)]
    ).combine_chunks()


def _split_into_runs(words: pa.ListArray, lookup_table: pa.Table) -> pa.ListArray:
    """Split each text into runs of an optional ``rare`` word and the cached ``ids`` that follow."""
    lookup_indices = pc.index_in(words.values, lookup_table["word"])
    is_rare = lookup_indices.is_null().to_numpy(zero_copy_only=False)
    cached_ids = lookup_table["ids"].chunk(0).take(lookup_indices)
    text_offsets = words.offsets.to_numpy()
    run_offsets = np.union1d(np.flatnonzero(is_rare), text_offsets)

    run_starts = run_offsets[:-1]
    rare_words = words.values.take(pa.array(run_starts, mask=~is_rare[run_starts]))
    ids = pa.ListArray.from_arrays(
        cached_ids.offsets.take(run_offsets), cached_ids.values
    )
    runs = pa.StructArray.from_arrays([rare_words, ids], ["rare", "ids"])
    return Bags(run_starts, np.searchsorted(run_offsets, text_offsets)).to_arrow(runs)
