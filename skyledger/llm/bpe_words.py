"""Standard byte-level BPE pre-tokenization, vectorized over a batch of texts."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from skyledger.llm.words import Bags

# Reference definition of a word. Matching it word by word is several times slower than pretokenize.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def build_char_class_table() -> np.ndarray:
    """Build a lookup table classifying each code point as letter, number, whitespace or other."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def pretokenize(texts: pa.Array, char_classes: np.ndarray) -> pa.ListArray:
    """Split each text into the matches of ``SPLIT_PATTERN``, returned as UTF-8 bytes."""
    joined = "".join(texts.to_pylist())
    num_chars = len(joined)
    code_points = np.frombuffer(f"{joined}\0\0\0".encode("utf-32-le"), np.uint32)
    text_starts = Bags.of_sizes(code_points, pc.utf8_length(texts).to_numpy()).offsets
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[text_starts] = True

    classes = char_classes[code_points]
    is_word_start = is_text_start | (classes != np.roll(classes, 1))
    # Split off the last whitespace character before a word; a plain space attaches to that word.
    is_last_space = (classes == _SPACE) & np.roll(
        (classes != _SPACE) & ~is_text_start, -1
    )
    is_word_start = (is_word_start | is_last_space) & ~np.roll(
        is_last_space & (code_points == ord(" ")), 1
    )
    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == letter)
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + len(suffix) + 1] = (
            False,
            True,
        )

    word_starts = np.flatnonzero(is_word_start[: num_chars + 1])
    data = f"{joined}\0".encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    buffers = [
        None,
        pa.py_buffer(byte_offsets[word_starts].astype(np.int32)),
        pa.py_buffer(data),
    ]
    words = pa.Array.from_buffers(pa.binary(), len(word_starts) - 1, buffers)
    return Bags(word_starts, np.searchsorted(word_starts, text_starts)).to_arrow(words)
