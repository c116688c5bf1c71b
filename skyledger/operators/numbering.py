"""Scalable row numbering, either global or within groups of any size.

A window function sorts each group in a single task. To avoid that bottleneck, a whole table or a
skewed group is range-partitioned into roughly equal parts. Each partition is numbered independently,
then row offsets and lag values are carried across partition boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    expr,
    lag,
    row_number,
    spark_partition_id,
)

from skyledger.operators.joins import salt_buckets_per_key, task_count
from skyledger.workspace import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def sort_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ascending by ``order``, with nulls last.

    Ties are broken by source partition ID, so a large group of equal rows can span multiple range
    partitions.
    """
    sort_cols = [*map(asc_nulls_last, order), "_source"]
    return (
        df.withColumn("_source", spark_partition_id())
        .orderBy(*sort_cols)
        .drop("_source")
    )


def number_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number in :func:`sort_rows` order."""
    sorted_df = materialize(
        sort_rows(df, order).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_ROW_MASK} AS _row",
        )
    )
    # Safe to collect: one count per shuffle partition, regardless of input size.
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_sql = f"array({', '.join(map(str, offsets))})[_range]"
    return sorted_df.selectExpr(f"{offset_sql} + _row AS position", *df.columns)


def number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    clusters: int | None = None,
) -> DataFrame:
    """Add ``position``, a 1-based row number per group, ascending by ``order`` with nulls last.

    Each column in ``previous`` also gets a lag column, ``previous_<name>``, which is null at
    position 1. The group columns must not be null.

    Non-skewed groups need one shuffle, on ``cluster_by`` (a subset of the group columns) if given.
    If ``clusters`` is set, ``cluster_by`` must be a single column of IDs from 0 to ``clusters - 1``,
    and each ID gets its own partition. Only groups that sampling identifies as skewed are
    range-partitioned; both paths produce the same row numbers.
    """
    df = materialize(df)
    salt_buckets = salt_buckets_per_key(df, group_cols)
    non_skewed_df = df if salt_buckets is None else df.where(salt_buckets == 1)
    if clusters:
        non_skewed_df = non_skewed_df.repartitionById(clusters, *cluster_by)
    else:
        non_skewed_df = non_skewed_df.repartition(
            task_count(df), *(cluster_by or group_cols)
        )
    numbered_df = _number_by_window(non_skewed_df, group_cols, order, previous)
    if salt_buckets is None:
        return numbered_df
    return numbered_df.union(
        _number_by_range_partition(
            df.where(salt_buckets > 1), group_cols, order, previous
        )
    )


def _number_by_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*map(asc_nulls_last, order))
    lag_cols = {f"previous_{name}": lag(name).over(window) for name in previous}
    return df.withColumns(
        {"position": row_number().over(window).cast("bigint"), **lag_cols}
    )


def _number_by_range_partition(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str],
) -> DataFrame:
    num_partitions = task_count(df)
    partitioned_df = (
        df.repartitionByRange(num_partitions, *group_cols, *map(asc_nulls_last, order))
        .withColumn("_range", spark_partition_id())
        .repartitionById(num_partitions, "_range")
    )
    numbered_df = materialize(
        _number_by_window(partitioned_df, [*group_cols, "_range"], order, previous)
    )
    # Safe to broadcast: at most one group continues into each range partition.
    offsets = broadcast(_compute_group_offsets(numbered_df, group_cols, previous))
    return numbered_df.join(offsets, ["_range", *group_cols], "left").selectExpr(
        *df.columns,
        "position + coalesce(_rows_before, 0) AS position",
        *(
            f"if(position = 1, _row_before.{name}, previous_{name}) AS previous_{name}"
            for name in previous
        ),
    )


def _compute_group_offsets(
    numbered_df: DataFrame, group_cols: Sequence[str], previous: Sequence[str]
) -> DataFrame:
    """Return the row offset and preceding row for groups continued from an earlier partition."""
    key_sql = f"struct({', '.join(group_cols)})"
    last_row_sql = f"struct({', '.join([f'{key_sql} AS _key', 'position', *previous])})"
    boundaries = (
        numbered_df.groupBy("_range")
        .agg(
            expr(f"min({key_sql}) AS _first_key"), expr(f"max({last_row_sql}) AS _last")
        )
        .selectExpr(
            "*", "explode(array_distinct(array(_first_key, _last._key))) AS _key"
        )
    )
    # A group that extends into a later partition is the last group in each of its earlier ones.
    range_window = Window.partitionBy("_key").orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    return boundaries.select(
        "_range",
        "_key.*",
        F.sum("_last.position").over(preceding_window).alias("_rows_before"),
        lag("_last").over(range_window).alias("_row_before"),
    ).where("_rows_before IS NOT NULL")
