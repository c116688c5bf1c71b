"""Select the latest or top N rows per key, reducing each group before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, which must be unique within a key."""
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    # One aggregate per column lets Spark prune those that a caller never reads.
    aggs = [
        expr(f"max_by({name}, {sort_key}) AS {name}")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggs)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``position``.

    Spark applies the limit within each input partition, so a hot key is never shuffled in full.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(f"position <= {n:d}")
