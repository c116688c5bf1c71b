"""Arrow UDFs for word shingling and MinHash LSH banding.

One-permutation hashing (Li, Owen and Zhang, 2012) hashes each shingle once, splits the hash range
into bins and keeps the minimum of each bin. Optimal densification (Shrivastava, 2017) fills an
empty bin from the first non-empty bin in a random probe sequence shared by all documents.
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from skyledger.llm.words import (
    Bags,
    concat_ranges,
    splitmix64,
    slice_by_bytes,
    split_words,
)


def shingle_set(text: Column, width: int) -> Column:
    """Return the distinct shingles of a non-null text as 64-bit hashes."""

    @arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        batches = (
            hashed_shingles(texts[chunk], width) for chunk in slice_by_bytes(texts)
        )
        return pa.concat_arrays(
            [batch.to_arrow(batch.items.view(np.int64)) for batch in batches]
        )

    return shingles(text)


def sketch(text: Column, width: int, bands: int, band_rows: int) -> Column:
    """Return the ``size``, 128-bit ``digest`` and LSH ``buckets`` of a text's shingle set."""

    def build_sketches(shingle_sets: Bags) -> pa.Array:
        keys = band_keys(minhash_signatures(shingle_sets, bands * band_rows), bands)
        buckets = Bags.of_sizes(
            keys.ravel().view(np.int64), np.full(len(shingle_sets), bands)
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets], pa.binary()
        )
        columns = [pa.array(shingle_sets.sizes), digests, buckets.to_arrow()]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "buckets"])

    @arrow_udf("size bigint, digest binary, buckets array<bigint>")
    def minhash(texts: pa.Array) -> pa.Array:
        batches = (
            hashed_shingles(texts[chunk], width) for chunk in slice_by_bytes(texts)
        )
        return pa.concat_arrays([build_sketches(batch) for batch in batches])

    return minhash(text)


def hashed_shingles(texts: pa.Array, width: int) -> Bags:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A non-empty text with fewer than ``width`` words yields a single shingle.
    """
    words, vocab = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    starts = words.offsets[:-1] + width * np.arange(len(words))
    padded = np.zeros(len(words.items) + width * (len(words) + 1), np.uint64)
    padded[concat_ranges(starts, words.sizes)] = word_hashes[words.items]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes + padded[offset : offset - width])

    sizes = np.maximum(words.sizes - width + 1, words.sizes > 0)
    shingles = Bags.of_sizes(hashes[concat_ranges(starts, sizes)], sizes)
    for text_shingles in shingles:
        text_shingles.sort()
    is_first_occurrence = np.ones(len(shingles.items), bool)
    is_first_occurrence[1:] = shingles.items[1:] != shingles.items[:-1]
    is_first_occurrence[shingles.offsets[:-1][sizes > 0]] = True
    return shingles.where(is_first_occurrence)


def minhash_signatures(shingle_sets: Bags, num_bins: int) -> np.ndarray:
    """Return a densified signature of ``num_bins`` hashes per sorted set, or zeros if it is empty."""
    flat_idx = shingle_sets.owners * num_bins + _bin_index(shingle_sets.items, num_bins)
    is_bin_min = np.diff(flat_idx, prepend=-1) > 0
    min_hashes = np.zeros(len(shingle_sets) * num_bins, np.uint64)
    is_filled = np.zeros(len(shingle_sets) * num_bins, bool)
    min_hashes[flat_idx[is_bin_min]] = shingle_sets.items[is_bin_min]
    is_filled[flat_idx[is_bin_min]] = True

    empty_idx = np.flatnonzero(~is_filled & np.repeat(shingle_sets.sizes > 0, num_bins))
    empty_bins = empty_idx % num_bins
    for attempt in count(1):
        if not len(empty_idx):
            return min_hashes.reshape(len(shingle_sets), num_bins)
        probe_bins = _bin_index(
            splitmix64(np.arange(num_bins, dtype=np.uint64) + np.uint64(attempt << 32)),
            num_bins,
        )
        probe_idx = empty_idx - empty_bins + probe_bins[empty_bins]
        is_hit = is_filled[probe_idx]
        min_hashes[empty_idx[is_hit]] = min_hashes[probe_idx[is_hit]]
        empty_idx = empty_idx[~is_hit]
        empty_bins = empty_bins[~is_hit]


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each band's index and bin values into one LSH bucket key per signature and band."""
    keys = np.arange(bands, dtype=np.uint64)
    for bin_values in np.hsplit(signatures, signatures.shape[1] // bands):
        keys = splitmix64(keys + bin_values)
    return keys


def _bin_index(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(num_bins) >> np.uint64(32)).astype(
        np.int64
    )
