"""The common schema that every feed is parsed into.

An *entry* is a row with ``file_path``, ``position``, ``status``, ``reason``, ``raw_text`` and the
fields of the feed's records. Every file has at least one entry, so a single parse serves both the
load and all reports about it. ``status`` is one of:

* ``loaded``: a record; ``position`` is its number in the file, or its line number in a CSV;
* ``unreadable``: a file that can't be parsed, with a ``reason`` and its ``raw_text``;
* ``rejected``: an invalid CSV line or record, with a ``reason`` and its ``raw_text``;
* ``ignored``: a file whose name doesn't match the feed's naming pattern;
* ``skipped``: a header, an empty line, or a readable file without records.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, posexplode_outer
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.functions.evaluation import with_pushdown_barrier

IS_LOADED = "status = 'loaded'"
IS_FAILED = "status IN ('unreadable', 'rejected')"

Record = Mapping[str, str | None]


def filter_loaded(entries: DataFrame) -> DataFrame:
    """Return the loaded records, without the parse status columns."""
    return entries.where(IS_LOADED).drop("status", "reason", "raw_text")


def require_field(entries: DataFrame, key: str, fields: Iterable[str]) -> DataFrame:
    """Reject the records whose ``key`` is null, keeping their ``fields`` as JSON ``raw_text``."""
    is_missing_key = f"{IS_LOADED} AND {key} IS NULL"
    return entries.withColumns(
        {
            "status": expr(f"if({is_missing_key}, 'rejected', status)"),
            "reason": expr(f"if({is_missing_key}, 'no {key}', reason)"),
            "raw_text": expr(
                f"if({is_missing_key}, to_json(struct({', '.join(fields)})), raw_text)"
            ),
        }
    )


def documents_to_entries(documents: DataFrame) -> DataFrame:
    """Explode each file's parsed ``records`` into entries. Files with a ``reason`` are unreadable."""
    files = documents.withColumn(
        "raw_text", expr("if(reason IS NULL, NULL, file_text)")
    )
    file_columns = [
        name for name in files.columns if name not in ("file_text", "records")
    ]
    return files.select(*file_columns, posexplode_outer("records")).selectExpr(
        *file_columns,
        """CASE WHEN reason IS NOT NULL THEN 'unreadable'
                WHEN pos IS NULL THEN 'skipped'
                ELSE 'loaded' END AS status""",
        "pos + 1L AS position",
        "col.*",
    )


def parse_entries_in_python(
    files: DataFrame,
    text: Column,
    read_records: Callable[[str], Iterable[Record]],
    known_fields: Iterable[str],
) -> DataFrame:
    """Parse files into entries with an Arrow UDF, for formats that Spark can't parse natively.

    ``read_records`` must raise ValueError for an unreadable file. Besides the known fields, each
    record gets ``fieldNames`` (all of its field names) and ``otherFields`` (its unknown fields).
    """
    known_names = tuple(known_fields)
    record_type = pa.struct(
        {
            **dict.fromkeys(known_names, pa.string()),
            "fieldNames": pa.list_(pa.string()),
            "otherFields": pa.map_(pa.string(), pa.string()),
        }
    )
    document_type = pa.struct({"records": pa.list_(record_type), "reason": pa.string()})

    def to_row(record: Record) -> tuple:
        other_fields = [
            (name, value) for name, value in record.items() if name not in known_names
        ]
        return *map(record.get, known_names), list(record), other_fields

    def parse_document(file_text: str) -> tuple:
        try:
            return [to_row(record) for record in read_records(file_text)], None
        except ValueError as error:
            return None, " ".join(str(error).split())

    @arrow_udf(from_arrow_type(document_type))
    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Yield per file, so only one file at a time is held in memory as Python objects.
        for batch in batches:
            for file_text in batch:
                yield pa.array([parse_document(file_text.as_py())], document_type)

    # Pickle the reader's module by value, so executors don't need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[read_records.__module__])
    parsed_df = files.withColumn("document", with_pushdown_barrier(parse_batches(text)))
    return documents_to_entries(parsed_df.select(*files.columns, "document.*"))
