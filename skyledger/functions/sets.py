"""Aggregates over sets of low-cardinality values, such as years or months."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, collect_set, flatten


def union_agg(arrays: Column | str) -> Column:
    """Union a group's sorted arrays. The aggregation buffer stores each distinct array once."""
    return array_distinct(flatten(collect_set(arrays)))
