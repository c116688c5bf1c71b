"""License detection by hashing canonicalized text, using only native Spark expressions.

Each text is normalized to what the SPDX matching guidelines treat as significant, and its SHA-256
digest is matched against the digests of known licenses and license notices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    expr,
    flatten,
    get,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from skyledger.llm.expressions import clean_text, let
from skyledger.llm.known_licenses import known_licenses
from skyledger.operators.joins import skew_join
from skyledger.workspace import materialize_with_metric

# Equivalent spellings, as they appear after whitespace and punctuation are removed.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright statement, but not a line of license text that starts "copyright notice".
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n(©]*+(?:copyright[ :]*+(?:\(c\)|[©\d\[<{])|\(c\) *+\d|©)"
    r".*?(?=all rights reserved|$)"
)
_ALL_RIGHTS_RESERVED = "allrightsreserved"

# The text before and after each place where a BSD, ISC or MIT license may name its holder.
_HOLDER_DELIMITERS = {
    "neitherthename": "maybeusedtoendorse",
    "softwareisprovidedby": "asisandany",
    "providedasisand": "disclaimsallwarranties",
    "innoeventshall": "beliablefor",
}
_MAX_HOLDER_LENGTH = 120

# Broadcast join threshold for the known digests. Above it, both sides are shuffled.
_MAX_BROADCAST_DIGESTS = 200_000


def scan_licenses(
    docs: DataFrame,
    known: DataFrame | None = None,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Detect licenses and return ``license``, ``licenses`` and ``matches`` for each id.

    A full-text match takes precedence. Otherwise, paragraph and line matches are used, which
    detects notices embedded in other text. ``matches`` lists the ``first_line`` (one-based),
    ``scope`` and ``license`` of each match. ``licenses`` holds the sorted, distinct license names.
    ``license`` comes from the match with the widest scope, with ties broken by position, then name.

    ``known`` has the columns ``license`` and ``text`` and defaults to :func:`known_licenses`. An
    unmatched text, including a null or empty one, gets a null ``license`` and empty arrays. Rows
    with the same id, including null, are aggregated into one result. Other columns are not read.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    canonical_text = let(canonicalize_lines(clean_text("text")), _join_lines)
    digests, num_digests = materialize_with_metric(
        known.where(canonical_text != "")
        .select("license", _digest(canonical_text).alias("digest"))
        .distinct()
    )
    candidates = docs.select(
        col(id_column).alias("id"),
        inline(let(canonicalize_lines(clean_text(text)), _build_match_candidates)),
    )
    lookup_df = broadcast(digests) if num_digests <= _MAX_BROADCAST_DIGESTS else digests
    is_match = col("license").isNotNull()
    match = when(is_match, struct("first_line", "scope", "license"))
    full_text_matches = "filter(matches, m -> m.scope = 'text')"
    ranking_keys = "transform(matches, m -> struct(m.scope = 'line', m.first_line, m.license AS name))"
    return (
        skew_join(candidates, lookup_df, "digest", "left")
        .where(is_match | (col("scope") == "text"))
        .groupBy(col("id").alias(id_column))
        .agg(sort_array(collect_set(match)).alias("matches"))
        .withColumn(
            "matches",
            expr(f"if(size({full_text_matches}) > 0, {full_text_matches}, matches)"),
        )
        .select(
            id_column,
            expr(f"array_min({ranking_keys}).name AS license"),
            expr("sort_array(array_distinct(matches.license)) AS licenses"),
            "matches",
        )
    )


def canonicalize_lines(text: Column) -> Column:
    """Split a text into lowercase, alphanumeric-only lines with normalized spelling.

    Copyright statements become empty lines. Whitespace is also removed, so the joined lines are
    the same regardless of line wrapping, hyphenation or comment markers.
    """
    without_copyright = regexp_replace(lower(text), _COPYRIGHT_LINE, "")
    ampersands_expanded = replace(without_copyright, lit(" & "), lit("and"))
    normalized = regexp_replace(ampersands_expanded, r"[^\p{L}\p{N}\n]++", "")
    for variant, canonical in _SPELLING_VARIANTS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return split(normalized, "\n")


def _join_lines(lines: Column) -> Column:
    """Concatenate lines, dropping "All rights reserved" unless it is the only content.

    Alongside other lines, the phrase is considered part of the copyright statement.
    """
    terms = array_join(array_remove(lines, _ALL_RIGHTS_RESERVED), "")
    fallback = when(
        array_contains(lines, _ALL_RIGHTS_RESERVED), _ALL_RIGHTS_RESERVED
    ).otherwise("")
    return let(terms, lambda joined: when(joined != "", joined).otherwise(fallback))


def _digest(canonical_text: Column) -> Column:
    """Return the SHA-256 digest of a canonical text with copyright holder names removed."""
    name_pattern = f".{{0,{_MAX_HOLDER_LENGTH}}}?"
    holder_pattern = "|".join(
        f"(?<={before}){name_pattern}(?={after})"
        for before, after in _HOLDER_DELIMITERS.items()
    )

    def strip_holder_names(terms: Column) -> Column:
        # All these licenses disclaim liability, and a substring check is much cheaper than the regex.
        has_disclaimer = contains(terms, lit("innoeventshall"))
        return when(
            has_disclaimer, regexp_replace(terms, holder_pattern, "")
        ).otherwise(terms)

    return unhex(sha2(let(canonical_text, strip_holder_names), 256))


def _build_match_candidates(lines: Column) -> Column:
    """Return ``first_line``, ``scope`` and ``digest`` for the text, its paragraphs and its lines."""

    def build_candidate(
        first_line: Column, scope: str, canonical_text: Column
    ) -> Column:
        return struct(
            first_line.alias("first_line"),
            lit(scope).alias("scope"),
            _digest(canonical_text).alias("digest"),
        )

    def find_paragraph_boundaries(direction: int) -> Column:
        def is_boundary(line_no: Column) -> Column:
            adjacent_line = coalesce(get(lines, line_no - 1 + direction), lit(""))
            return (lines[line_no - 1] != "") & (adjacent_line == "")

        return F.filter(sequence(lit(1), size(lines)), is_boundary)

    def build_partial_candidates(paragraph_starts: Column) -> Column:
        def expand_paragraph(first: Column, last: Column) -> Column:
            paragraph = build_candidate(
                first, "paragraph", _join_lines(F.slice(lines, first, last - first + 1))
            )
            line_candidates = transform(
                sequence(first, last),
                lambda line_no: when(
                    first < last, build_candidate(line_no, "line", lines[line_no - 1])
                ),
            )
            return concat(
                array(when(size(paragraph_starts) > 1, paragraph)), line_candidates
            )

        return array_compact(
            flatten(
                zip_with(
                    paragraph_starts, find_paragraph_boundaries(1), expand_paragraph
                )
            )
        )

    return concat(
        array(build_candidate(lit(1), "text", _join_lines(lines))),
        let(find_paragraph_boundaries(-1), build_partial_candidates),
    )
