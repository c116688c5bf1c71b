"""Words and subword features of a batch of texts, as flat arrays for use inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The working arrays of a slice take up to a hundred times its text.
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Bags:
    """Lists of integers, end to end: list ``i`` is ``items[offsets[i]:offsets[i + 1]]``."""

    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, items: np.ndarray, sizes: np.ndarray) -> "Bags":
        return cls(items, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each item, the number of its list."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.items[start:end] for start, end in zip(bounds, bounds[1:]))

    def take(self, lists: np.ndarray) -> "Bags":
        """The lists with the given numbers."""
        starts = self.offsets[lists]
        sizes = self.offsets[lists + 1] - starts
        return Bags.of_sizes(self.items[concat_ranges(starts, sizes)], sizes)

    def extended(self, other: "Bags") -> "Bags":
        """Each list followed by the items of the list with the same number in ``other``."""
        ends = np.repeat(self.offsets[1:], other.sizes)
        return Bags(
            np.insert(self.items, ends, other.items), self.offsets + other.offsets
        )

    def where(self, keep: np.ndarray) -> "Bags":
        """The same lists with only the items that ``keep`` marks."""
        return Bags.of_sizes(self.items[keep], self.sums(keep, np.int64))

    def sums(self, values: np.ndarray, dtype: type | None = None) -> np.ndarray:
        """Per list, the sum of ``values``, which has one entry or row per item."""
        totals = np.zeros((len(self), *values.shape[1:]), dtype or values.dtype)
        filled = self.sizes > 0
        totals[filled] = np.add.reduceat(
            values, self.offsets[:-1][filled], dtype=totals.dtype
        )
        return totals

    def to_arrow(self, values: pa.Array | np.ndarray | None = None) -> pa.ListArray:
        """The lists, or lists of the same shape that hold ``values``."""
        offsets = pa.array(self.offsets, pa.int32())
        return pa.ListArray.from_arrays(
            offsets, self.items if values is None else values
        )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integer ranges of the given starts and sizes, end to end."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers that mixes all bits: the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``max_bytes``; there is at least one run."""
    run = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    return map(slice, cuts, cuts[1:])


def split_words(texts: pa.Array) -> tuple[Bags, pa.Array]:
    """Each text's words, as indexes into the distinct words. ASCII white space separates them."""
    pieces = pc.ascii_split_whitespace(texts)
    coded = pieces.flatten().dictionary_encode()
    words = Bags.of_sizes(coded.indices.to_numpy(), pieces.value_lengths().to_numpy())
    return (
        words.where(words.items != coded.dictionary.index("").as_py()),
        coded.dictionary,
    )


def subword_features(words: pa.Array, lengths: range, bits: int) -> Bags:
    """Per word, its features hashed to ``bits`` bits.

    Each run of letters gives, in lower case, itself as a whole and its character n-grams of the
    given lengths. The edges of a run count as characters, so that prefixes and suffixes differ
    from the same letters inside it. A word without letters has no features.
    """
    joined = " ".join(["", *words.to_pylist(), ""]).lower()
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    size, padding = len(points), (0, lengths.stop)
    is_letter = np.pad(np.char.isalpha(points.view("U1")), padding)
    letters = np.pad(points, padding) * is_letter.astype(np.uint64)
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    shift = np.uint64(64 - bits)

    # One row per character: the n-grams that start at it, then the run that starts at it.
    features = np.full((size, len(lengths) + 1), -1, np.int32)
    hashes = np.ones(size, np.uint64)
    inner_letters = np.ones(size, bool)
    for length in range(1, lengths.stop):
        hashes = (hashes + letters[length - 1 :][:size]) * multiplier
        if length <= 2:
            in_run = is_letter[:size] | is_letter[length - 1 :][:size]
        else:
            in_run = inner_letters = inner_letters & is_letter[length - 2 :][:size]
        if length in lengths:
            hashed = (hashes >> shift).astype(np.int32)
            features[:, length - lengths.start] = np.where(in_run, hashed, -1)

    starts = np.flatnonzero(is_letter[1:size] & ~is_letter[: size - 1]) + 1
    run_sizes = np.flatnonzero(is_letter[:size] & ~is_letter[1 : size + 1]) + 1 - starts
    runs = Bags.of_sizes(letters[is_letter], run_sizes)
    places = concat_ranges(np.zeros_like(starts), run_sizes).astype(np.uint64)
    features[starts, -1] = (
        runs.sums(splitmix64(runs.items | places << np.uint64(21))) >> shift
    )

    by_word = Bags(
        features[:-1].ravel(), np.flatnonzero(points == ord(" ")) * features.shape[1]
    )
    return by_word.where(by_word.items >= 0)
