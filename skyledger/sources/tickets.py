"""Parse ticket files: CSVs that each have their own header, with columns in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    expr,
    lit,
    map_from_arrays,
    transform,
)

from skyledger.functions.csv import field_at, split_csv
from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.functions.numbers import digits_to_bigint
from skyledger.schemas import RECORD_SCHEMAS

FIELDS = list(RECORD_SCHEMAS["tickets"])

_REASON_SQL = """
    CASE WHEN line_no = 1 THEN NULL
         WHEN fields IS NULL THEN 'unclosed quoted field'
         WHEN header IS NULL AND line_text != '' THEN 'unclosed quoted field in the header'
         WHEN array_size(fields) > array_size(header) THEN 'more fields than the header' END
"""
_STATUS_SQL = """
    CASE WHEN reason IS NOT NULL THEN 'rejected'
         WHEN line_no = 1 OR line_text = '' THEN 'skipped'
         ELSE 'loaded' END
"""


def parse_tickets(lines: DataFrame) -> DataFrame:
    """Parse ticket CSV lines into entries. Missing columns and empty fields become null."""
    field_exprs = {name: _get_field_by_name(name) for name in FIELDS}
    field_exprs["flightNumber"] = digits_to_bigint(field_exprs["flightNumber"])
    other_names = array_except("header", lit(FIELDS))
    other_fields = map_from_arrays(
        other_names, transform(other_names, _get_field_by_name)
    )
    return (
        lines.withColumn("fields", with_pushdown_barrier(split_csv(col("line_text"))))
        .withColumns(
            {"reason": expr(_REASON_SQL), **field_exprs, "otherFields": other_fields}
        )
        .selectExpr(
            "file_path",
            "modified_at",
            "line_no AS position",
            f"{_STATUS_SQL} AS status",
            "reason",
            "if(reason IS NULL, NULL, line_text) AS raw_text",
            *field_exprs,
            "if(reason IS NULL AND line_no > 1, otherFields, NULL) AS otherFields",
            "array_distinct(header) AS fieldNames",
        )
    )


def _get_field_by_name(name: Column | str) -> Column:
    return field_at("fields", array_position("header", name).cast("int") - 1)
