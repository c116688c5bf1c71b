"""Losslessly expand a map of JSON values into typed columns."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    every,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from skyledger.functions.json_text import json_type, unquote_json

# The type of a field that holds arrays, objects or mixed types. Its column stores the values as
# JSON text, so "7" and 7 remain distinct.
JSON = "json"

# High-cardinality keys, such as ids, would produce a schema too wide for Spark to plan.
_COLUMN_COUNT_LIMIT = 50_000
_DOUBLE_DIGITS, _DECIMAL_DIGITS = 15, 38


def infer_field_types(
    df: DataFrame, map_col: Column, mixed: str = JSON
) -> dict[str, str]:
    """Infer the narrowest lossless type for each key of ``map_col``, sorted by key.

    A key with arrays, objects or values of several types gets the type ``mixed``.
    """
    value = col("value")
    digits = regexp_replace(value, r"[eE].*|\D", "")
    is_double = (value.try_cast("double").cast("string") == value) | (
        (length(btrim(digits, lit("0"))) <= _DOUBLE_DIGITS)
        & ~value.rlike(r"[eE].?\d{3}")
    )
    numeric_aggs = {
        "bigint": every(
            value.rlike(r"\A-?\d+\z") & value.try_cast("bigint").isNotNull()
        ),
        "double": every(is_double),
        "decimal": every(~value.rlike("[a-zA-Z]")),
        "whole": F.max(length(regexp_extract(value, r"\d+", 0))),
        "scale": F.max(length(regexp_extract(value, r"\.(\d+)", 1))),
    }
    field_stats = (
        df.select(explode(map_col))
        .withColumn("kind", json_type(value))
        .withColumn("value", when(col("kind") == "number", value).otherwise("0"))
        .groupBy("key")
        .agg(
            collect_set("kind").alias("kinds"),
            *(agg.alias(name) for name, agg in numeric_aggs.items()),
        )
        .orderBy("key")
        .take(_COLUMN_COUNT_LIMIT)
    )
    if len(field_stats) == _COLUMN_COUNT_LIMIT:
        raise ValueError(
            f"The records have {len(field_stats)} or more field names, too many for columns"
        )

    def infer_narrowest_type(field) -> str:
        value_type = "+".join(field.kinds) or "string"
        if value_type != "number":
            return value_type if value_type in ("string", "boolean") else mixed
        if field.bigint or field.double:
            return "bigint" if field.bigint else "double"
        precision = field.whole + field.scale
        fits_decimal = field.decimal and precision <= _DECIMAL_DIGITS
        return f"decimal({precision},{field.scale})" if fits_decimal else JSON

    return {field.key: infer_narrowest_type(field) for field in field_stats}


def expand_map_to_columns(
    df: DataFrame, map_col: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Replace ``map_col`` with one column per field in ``types``, which is inferred by default.

    Column names are case-insensitive. On a name collision, the field gets the first available name
    among ``<name>_2``, ``<name>_3`` and so on.
    """
    types = infer_field_types(df, col(map_col)) if types is None else types
    used_names = {"", *(name.lower() for name in df.columns)}
    columns = []
    for name, sql_type in types.items():
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(unique_name.lower())
        value = col(map_col)[name]
        columns.append(
            (value if sql_type == JSON else unquote_json(value).cast(sql_type)).alias(
                unique_name
            )
        )
    return df.select("*", *columns).drop(map_col)


def union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by name, filling missing columns with null and casting type conflicts to string."""
    types_by_column = defaultdict(set)
    for df in tables:
        for name, sql_type in df.dtypes:
            types_by_column[name.lower()].add(sql_type)

    def align_column_type(name: str) -> Column:
        column = col("`{}`".format(name.replace("`", "``")))
        return (
            column
            if len(types_by_column[name.lower()]) == 1
            else column.cast("string").alias(name)
        )

    union_allow_missing = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_allow_missing,
        (df.select(*map(align_column_type, df.columns)) for df in tables),
    )
