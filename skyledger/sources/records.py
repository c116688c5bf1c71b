"""Records with their known fields as columns and any extra fields as typed JSON values."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    map_filter,
    min_by,
    posexplode,
    regexp_replace,
    struct,
    transform_values,
    when,
)

from skyledger.functions.json_text import (
    to_json_number,
    parse_objects,
    unquote_json,
    to_json_string,
)
from skyledger.operators.joins import skew_join
from skyledger.operators.widening import infer_field_types
from skyledger.schemas import Schema
from skyledger.workspace import materialize

OTHER_FIELDS_COLUMN = "otherFields"


@dataclass(frozen=True)
class Records:
    """``rows`` with extra fields in the ``otherFields`` map, and their SQL types in ``further``."""

    rows: DataFrame
    further: Mapping[str, str]

    @classmethod
    def of(
        cls, df: DataFrame, field_types: Mapping[str, str] | None = None
    ) -> "Records":
        """Create records from rows whose extra fields, if any, are already JSON-encoded."""
        if field_types is None:
            field_types = (
                infer_field_types(df, col(OTHER_FIELDS_COLUMN))
                if OTHER_FIELDS_COLUMN in df.columns
                else {}
            )
        return cls(df, field_types)

    @classmethod
    def of_csv(
        cls, df: DataFrame, field_types: Mapping[str, str] | None = None
    ) -> "Records":
        """Create records from CSV rows. A column is inferred as numeric only if all values are."""

        def encode_for_inference(_: Column, text: Column) -> Column:
            return coalesce(to_json_number(text), when(text.isNotNull(), '""'))

        if field_types is None:
            field_types = infer_field_types(
                df,
                transform_values(OTHER_FIELDS_COLUMN, encode_for_inference),
                mixed="string",
            )
        string_fields = [
            name for name, sql_type in field_types.items() if sql_type == "string"
        ]

        def encode_as_json(name: Column, text: Column) -> Column:
            return when(name.isin(string_fields), to_json_string(text)).otherwise(
                to_json_number(text)
            )

        return cls(
            df.withColumn(
                OTHER_FIELDS_COLUMN,
                transform_values(OTHER_FIELDS_COLUMN, encode_as_json),
            ),
            field_types,
        )


def read_json_records(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read records from a JSON file or directory, adding ``otherFields`` and the sort key ``place``.

    Each file is either JSON Lines or a single array, which must fit in one task. ``place`` orders
    records by file name, then by position in the file. Malformed JSON raises an error.
    """
    uri_expr = "_metadata.file_path AS uri"
    text_expr = r"regexp_replace(value, '\\A[\\s\\uFEFF]+', '') AS text"
    lines = spark.read.text(path).selectExpr(
        uri_expr,
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS no",
        text_expr,
    )
    lines = lines.where("text != ''")
    starts_with_array = min_by(col("text").startswith("["), struct("block", "no"))
    file_formats = materialize(
        lines.groupBy("uri").agg(starts_with_array.alias("is_array"))
    )

    json_arrays = skew_join(lines, file_formats.where("NOT is_array"), "uri", "semi")
    json_arrays = json_arrays.withColumn("text", format_string("[%s]", "text"))
    if not file_formats.where("is_array").isEmpty():
        files = spark.read.text(path, wholetext=True).selectExpr(
            uri_expr, "0L", "0L", text_expr
        )
        json_arrays = json_arrays.union(files.where(col("text").startswith("[")))

    def extract_known_field(name: str) -> Column:
        value = unquote_json(col("fields")[name])
        # Some tools write integers as floats (34.0) when the column contains nulls.
        value = (
            regexp_replace(value, r"\.0*\z", "") if schema[name] == "bigint" else value
        )
        return value.cast(schema[name]).alias(name)

    objects = posexplode(parse_objects(col("text"), "FAILFAST")).alias(
        "element", "fields"
    )
    return json_arrays.select("uri", "block", "no", objects).select(
        struct("uri", "block", "no", "element").alias("place"),
        *map(extract_known_field, schema),
        map_filter("fields", lambda name, _: ~name.isin(*schema)).alias(
            OTHER_FIELDS_COLUMN
        ),
    )
