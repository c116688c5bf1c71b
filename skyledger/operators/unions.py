"""Exact cardinalities of set unions, where one large set may belong to many unions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.operators.joins import salted_join, skew_join, task_count
from skyledger.workspace import materialize, materialize_with_metric

# A set in more unions than this is considered hot: too expensive to replicate for each union.
MAX_COPIES = 16


def union_sizes(
    members: DataFrame, unions: DataFrame, union_keys: Sequence[str]
) -> DataFrame:
    """Return the distinct element count of each non-empty union as ``size``.

    ``members`` has ``owner`` and ``element``. ``unions`` has a row for each ``owner`` in the union
    identified by the ``union_keys`` columns, which must not be null.

    A union that contains hot sets starts from the size of the largest one, its base, and counts
    only the elements that are not in the base. This avoids replicating the base for each union.
    """
    unions = materialize(unions.select("owner", *union_keys).distinct())
    usage_counts = materialize(
        unions.where("owner IS NOT NULL").groupBy("owner").count()
    )
    has_hot_sets, avg_copies = usage_counts.selectExpr(
        f"any(count > {MAX_COPIES})", f"avg(least(count, {MAX_COPIES}))"
    ).first()
    num_partitions = task_count(members, members.count() * (avg_copies or 0))
    if not has_hot_sets:
        return _count(
            salted_join(members, unions, "owner", spread_by="element"),
            union_keys,
            num_partitions,
        )

    hot_sets = materialize(usage_counts.where(f"count > {MAX_COPIES}"))
    base_elements = materialize(
        skew_join(members, hot_sets, "owner", "semi")
        .selectExpr("owner AS base", "element")
        .distinct()
    )
    hot_set_sizes = base_elements.groupBy(expr("base AS owner")).count()
    bases = materialize(
        skew_join(unions, hot_set_sizes, "owner")
        .groupBy(*union_keys)
        .agg(expr("max_by(owner, count) AS base"), expr("max(count) AS size"))
    )
    non_base_sets = skew_join(unions, bases.drop("size"), union_keys, "left").where(
        "NOT owner <=> base"
    )
    elements = salted_join(members, non_base_sets, "owner", spread_by="element")
    non_base_elements = skew_join(elements, base_elements, ["base", "element"], "anti")
    partial_sizes = _count(non_base_elements, union_keys, num_partitions).unionByName(
        bases.drop("base")
    )
    return partial_sizes.groupBy(*union_keys).agg(expr("sum(size) AS size"))


def _count(
    elements: DataFrame, union_keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Count the distinct elements of each union.

    Repartitions first: most rows are distinct, so map-side aggregation would only use up memory.
    """
    repartitioned = elements.repartition(num_partitions, *union_keys, "element")
    return repartitioned.groupBy(*union_keys).agg(
        expr("count(DISTINCT element) AS size")
    )
