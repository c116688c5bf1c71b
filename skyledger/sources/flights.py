"""Flight files: ``flights/YYYY/MM/*flight_data.json``, each one JSON array of objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    format_string,
    from_json,
    map_filter,
    map_keys,
    zip_with,
)

from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.functions.json_text import parse_objects
from skyledger.schemas import RECORD_SCHEMAS, to_ddl
from skyledger.sources.entries import documents_to_entries

FILE_SUFFIX = "flight_data.json"

_RECORD_TYPE = f"struct<{to_ddl(RECORD_SCHEMAS['flights'])}>"
_REASON_SQL = r"""
    CASE WHEN NOT is_flight_file THEN NULL
         WHEN parsed.corrupt IS NULL AND size(parsed.arrays) = 3
              AND get(parsed.arrays[0], 0).flightNumber = seal
              AND get(parsed.arrays[2], 0).flightNumber = seal
              AND NOT exists(parsed.arrays[1], element -> element IS NULL) THEN NULL
         WHEN file_text RLIKE '\\A\\s*\\z' THEN 'the file is empty'
         WHEN file_text RLIKE '\\A\\s*\\[' THEN 'the array is broken or holds more than objects'
         ELSE 'the file is not a JSON array' END
"""


def parse_flights(files: DataFrame, other_fields: bool = False) -> DataFrame:
    """Parse flight files into entries, with ``year`` and ``month`` from the last two directories.

    ``other_fields`` adds ``fieldNames`` and ``otherFields``, at the cost of a second parse.
    """
    annotated_files = files.selectExpr(
        "*",
        f"endswith(file_path, '{FILE_SUFFIX}') AS is_flight_file",
        "try_element_at(split(file_path, '/'), -3) AS year",
        "try_element_at(split(file_path, '/'), -2) AS month",
        "md5(file_text) AS seal",
    )
    text = expr("if(is_flight_file, file_text, NULL)")
    records = expr("if(reason IS NULL, parsed.arrays[1], NULL)")
    if other_fields:
        records = zip_with(records, parse_objects(text), _with_other_fields)
    documents = (
        annotated_files.withColumn(
            "parsed",
            with_pushdown_barrier(_parse_json_with_sentinel(text, col("seal"))),
        )
        .withColumn("reason", expr(_REASON_SQL))
        .withColumn("records", records)
        .drop("parsed", "seal")
    )
    status = expr("if(is_flight_file, status, 'ignored')")
    return (
        documents_to_entries(documents)
        .withColumn("status", status)
        .drop("is_flight_file")
    )


def _parse_json_with_sentinel(text: Column, sentinel: Column) -> Column:
    """Parse ``text`` between two sentinel arrays into ``arrays``, setting ``corrupt`` on errors.

    from_json stops after the first value and ignores trailing content. Between the sentinels, such
    content causes a syntax error or displaces a sentinel. The text can't forge the sentinel, which
    is its own hash.
    """
    sentinel_template = '[{"flightNumber":"%1$s"}]'
    return from_json(
        format_string(
            f'{{"arrays":[{sentinel_template},%2$s,{sentinel_template}]}}',
            sentinel,
            text,
        ),
        f"arrays array<array<{_RECORD_TYPE}>>, corrupt string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"},
    )


def _with_other_fields(record: Column, fields: Column) -> Column:
    # The year and month from the file path take precedence over those in the record.
    other_fields = map_filter(
        fields, lambda name, _: ~name.isin(*RECORD_SCHEMAS["flights"], "year", "month")
    )
    field_names = array_distinct(map_keys(fields))
    return record.withField("fieldNames", field_names).withField(
        "otherFields", other_fields
    )
