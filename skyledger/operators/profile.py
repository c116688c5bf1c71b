"""Exact column statistics for several tables in one pass over each."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# String conversions that preserve equality and distinctness; adding 0 normalizes -0.0 to 0.0.
_TO_STRING_SQL = {
    "double": "string({} + 0d)",
    "timestamp_ntz": "string(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {}))",
}


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts for each column of each table.

    String columns also get counts of blank and padded values, and their maximum length.
    """
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Profile one table, pre-aggregating so that a frequent value is shuffled once per task."""
    values_sql = ", ".join(
        _TO_STRING_SQL.get(dtype, "string({})").format(name)
        for name, dtype in df.dtypes
    )
    statistics = (
        df.selectExpr(f"posexplode(array({values_sql})) AS (column_no, value)")
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("sum(if(trim(value) = '', count, 0)) AS blank_count"),
            expr("sum(if(trim(value) NOT IN ('', value), count, 0)) AS padded_count"),
            expr("bigint(max(length(value))) AS max_length"),
        )
    )
    # Left join from the column list so that an empty table's columns still appear in the report.
    metadata_sql = ", ".join(
        f"({index}, '{name}', {dtype == 'string'})"
        for index, (name, dtype) in enumerate(df.dtypes)
    )
    column_metadata = df.sparkSession.sql(
        f"VALUES {metadata_sql} AS t(column_no, column_name, is_text)"
    )
    return column_metadata.join(statistics, "column_no", "left").selectExpr(
        f"'{table_name}' AS table_name",
        "column_name",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(null_count, 0) AS null_count",
        "coalesce(distinct_count, 0) AS distinct_count",
        "if(is_text, coalesce(blank_count, 0), NULL) AS blank_count",
        "if(is_text, coalesce(padded_count, 0), NULL) AS padded_count",
        "if(is_text, max_length, NULL) AS max_length",
    )
