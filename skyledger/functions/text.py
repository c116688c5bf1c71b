"""Name normalization and blocking keys for fuzzy matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    greatest,
    java_method,
    left,
    lit,
    lower,
    octet_length,
    regexp_replace,
    right,
    sequence,
    transform,
    trim,
    when,
    xxhash64,
)

# Spark has no Unicode normalization function, but it ships ICU and can call static Java methods.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalize_name(name: Column) -> Column:
    """Decompose, drop combining marks, lower-case and trim: `` Núñez`` gives ``nunez``."""
    decomposed = java_method(lit(_NORMALIZER), lit("decompose"), name, lit(False))
    has_non_ascii = octet_length(name) > F.length(name)
    unaccented = when(
        has_non_ascii, regexp_replace(decomposed, r"\p{M}", "")
    ).otherwise(name)
    return trim(lower(unaccented))


def one_edit_blocking_keys(word: Column, max_segments: Column) -> Column:
    """Generate blocking keys such that any two words within edit distance 1 share a key.

    The longer word is split into at most ``max_segments`` segments, and each key hashes the prefix
    and suffix around one segment. More segments give more keys but fewer false positives, and none
    with one segment per character.
    """

    def keys_for_length(length: Column) -> Column:
        width = ceil(length / max_segments).cast("int")

        def hash_without_segment(start: Column) -> Column:
            return xxhash64(
                length, start, left(word, start), right(word, length - start - width)
            )

        return transform(sequence(lit(0), length - 1, width), hash_without_segment)

    return concat(
        keys_for_length(greatest(F.length(word), lit(1))),
        keys_for_length(F.length(word) + 1),
    )
