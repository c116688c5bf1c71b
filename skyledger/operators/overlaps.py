"""Exact set overlap and set similarity self-joins.

Both take distinct rows of ``owner`` and ``element`` and use prefix filtering (Chaudhuri, Ganti and
Kaushik, "A primitive operator for similarity joins in data cleaning", ICDE 2006): with elements
sorted by ascending frequency, sets that share n elements still share one after dropping the n - 1
most frequent from each. Only the remaining prefixes are joined, so an element that occurs in a
large fraction of the sets generates no candidate pairs but still counts toward every overlap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, lit, pmod, size

from skyledger.operators.joins import (
    blocked_join,
    match_on_signature,
    salt_buckets_per_key,
    salted_join,
    skew_join,
    task_count,
    with_suffix,
)
from skyledger.operators.numbering import number_within
from skyledger.operators.picking import top_n_per_key
from skyledger.workspace import materialize, materialize_with_metric

_PAIR_COLUMNS = ["owner_a", "owner_b", "size_a", "size_b"]
_JACCARD = "shared / (size_a + size_b - shared) AS jaccard"
# Sets up to this size are shuffled as an array on each element row. Longer sets are matched by joins.
SHORT_SET = 256


def find_overlapping_sets(members: DataFrame, min_overlap: int) -> DataFrame:
    """Return the pairs of sets that share at least ``min_overlap`` elements.

    The result has ``owner_a`` < ``owner_b``, ``shared`` and ``jaccard``.
    """
    if min_overlap < 2:
        raise ValueError(
            "A minimum below 2 asks for all pairs of every element's owners"
        )
    members = materialize(members)
    num_partitions = task_count(members)
    # Salt hot owners so that no collected array is too large for a single task.
    salt_buckets = salt_buckets_per_key(members, ["owner"])
    salt_buckets = lit(1) if salt_buckets is None else salt_buckets
    sets, has_long_sets = materialize_with_metric(
        _with_frequency(members)
        .withColumn("part", pmod(F.hash("element"), salt_buckets))
        .repartition(num_partitions, "owner", "part")
        .groupBy("owner", "part")
        .agg(expr("sort_array(collect_list(struct(frequency, element))) AS ranked"))
        .select(
            "owner",
            "ranked",
            ((salt_buckets > 1) | (size("ranked") > SHORT_SET)).alias("is_long"),
        )
        .where(f"is_long OR size(ranked) >= {min_overlap}"),
        "count_if(is_long)",
    )
    short_sets = sets.where("NOT is_long").selectExpr(
        "owner", "ranked.element AS elements"
    )
    pairs = _match_short_sets(short_sets, min_overlap, num_partitions)
    if has_long_sets:
        long_members = materialize(
            sets.where("is_long").selectExpr("owner", "inline(ranked)")
        )
        pairs = pairs.unionByName(
            _match_long_sets(short_sets, long_members, min_overlap, num_partitions)
        )
    return pairs.selectExpr(
        "least(owner_a, owner_b) AS owner_a",
        "greatest(owner_a, owner_b) AS owner_b",
        "shared",
        _JACCARD,
    )


def _prefix_elements(sets: DataFrame, min_overlap: int) -> DataFrame:
    """Explode each set's prefix into one row per ``element``, with its 0-based index in ``place``."""
    prefix_sql = f"slice(elements, 1, size(elements) - {min_overlap - 1})"
    return sets.selectExpr(
        "*",
        "bigint(size(elements)) AS size",
        f"posexplode({prefix_sql}) AS (place, element)",
    )


def _match_short_sets(
    sets: DataFrame, min_overlap: int, num_partitions: int
) -> DataFrame:
    """Find overlapping pairs of short sets, filtering out false candidates before the next shuffle.

    Each element row includes the more frequent elements of its set. For the rarest element that
    two sets share, these arrays contain all their other shared elements.
    """
    # Repartition first, because exploding with the arrays multiplies the size of each scan partition.
    prefixes = _prefix_elements(
        sets.repartition(num_partitions), min_overlap
    ).selectExpr(
        "owner", "element", "size", "slice(elements, place + 2, size(elements)) AS rest"
    )
    return (
        match_on_signature(prefixes, "element", "owner", num_partitions)
        .selectExpr(
            *_PAIR_COLUMNS, "1L + size(array_intersect(rest_a, rest_b)) AS shared"
        )
        .where(f"shared >= {min_overlap}")
        .repartition(num_partitions, "owner_a", "owner_b")
        .groupBy(*_PAIR_COLUMNS)
        .agg(expr("max(shared) AS shared"))
    )


def _match_long_sets(
    short_sets: DataFrame,
    long_members: DataFrame,
    min_overlap: int,
    num_partitions: int,
) -> DataFrame:
    """Find overlapping pairs in which ``owner_b`` is a long set.

    Counts the matches on the first set's prefix, then looks up its remaining elements (the tail)
    in the long set.
    """
    tails = (
        top_n_per_key(
            long_members,
            ["owner"],
            [desc("frequency"), desc("element")],
            min_overlap - 1,
        )
        .groupBy("owner")
        .agg(expr("sort_array(collect_list(element)) AS tail"))
    )
    long_sets = materialize(_set_sizes(long_members, min_overlap).join(tails, "owner"))
    long_members = salted_join(long_members, long_sets, "owner", spread_by="element")
    side_b = materialize(
        long_members.selectExpr("owner AS owner_b", "size AS size_b", "element")
    )

    columns = ["owner AS owner_a", "size AS size_a", "element"]
    short_prefixes = _prefix_elements(short_sets, min_overlap).selectExpr(
        *columns,
        f"slice(elements, {1 - min_overlap}, {min_overlap - 1}) AS tail",
        "true AS is_short",
    )
    long_prefixes = long_members.where("NOT array_contains(tail, element)")
    side_a = materialize(
        skew_join(
            short_prefixes, side_b.select("element").distinct(), "element", "semi"
        ).union(long_prefixes.selectExpr(*columns, "tail", "false"))
    )
    candidates = (
        blocked_join(side_a, side_b, ["element"], "owner_a", task_count(side_a))
        .where("is_short OR owner_a < owner_b")
        .repartition(num_partitions, "owner_a", "owner_b")
        .groupBy(*_PAIR_COLUMNS, "tail")
        .count()
        .withColumn("element", explode("tail"))
    )
    membership_lookup = side_b.selectExpr("owner_b", "element", "true AS is_held")
    return (
        skew_join(candidates, membership_lookup, ["owner_b", "element"], "left")
        .where(f"is_held OR count >= {min_overlap}")
        .groupBy(*_PAIR_COLUMNS)
        .agg(expr("max(count) + count(is_held) AS shared"))
        .where(f"shared >= {min_overlap}")
    )


def find_similar_sets(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return the pairs of sets with a Jaccard similarity of at least ``threshold``.

    The result has ``owner_a`` < ``owner_b``, ``shared`` and ``jaccard``. Sets with fewer than
    ``min_size`` elements are excluded.
    """
    members = materialize(_with_frequency(materialize(members)))
    members_with_size = salted_join(
        members, _set_sizes(members, min_size), "owner", spread_by="element"
    )
    prefixes = (
        number_within(members_with_size, ["owner"], ["frequency", "element"])
        .where(f"position <= size - ceil({threshold} * size) + 1 AND frequency > 1")
        .selectExpr("owner", "element", "size", "size - position AS rest")
    )
    # Positional filter: overlap after the last prefix match is bounded by the shorter remainder.
    candidates = (
        match_on_signature(prefixes, "element", "owner")
        .groupBy(*_PAIR_COLUMNS)
        .agg(expr("count(*) + min(least(rest_a, rest_b)) AS at_most"))
        .where(f"at_most >= {threshold} * (size_a + size_b - at_most)")
    )
    side_a, side_b = (
        with_suffix(members.drop("frequency"), side, ["element"]) for side in "ab"
    )
    return (
        skew_join(
            skew_join(side_a, candidates, "owner_a"),
            side_b,
            ["owner_b", "element"],
            "semi",
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(expr("count(*) AS shared"))
        .where(f"shared >= {threshold} * (size_a + size_b - shared)")
        .selectExpr("owner_a", "owner_b", "shared", _JACCARD)
    )


def _with_frequency(members: DataFrame) -> DataFrame:
    frequencies = materialize(
        members.groupBy("element").agg(expr("count(*) AS frequency"))
    )
    return salted_join(members, frequencies, "element", spread_by="owner")


def _set_sizes(members: DataFrame, min_size: int) -> DataFrame:
    return (
        members.groupBy("owner")
        .agg(expr("count(*) AS size"))
        .where(f"size >= {min_size}")
    )
