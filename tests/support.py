"""Helpers to write test tables, read them without Spark, and compare results."""

import math
import os
from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from skyledger import pinned
from skyledger.cli import find_jobs
from skyledger.schemas import (
    CHANGED_FILES_SCHEMA,
    FILES_SCHEMA,
    LINES_SCHEMA,
    STORED_SCHEMAS,
)

FILE_TABLES = ("flight_files", "aircraft_files", "passenger_files", "ticket_files")
SCHEMAS = {
    **STORED_SCHEMAS,
    **dict.fromkeys(FILE_TABLES, FILES_SCHEMA),
    **dict.fromkeys(["airport_lines", "later_airport_lines"], LINES_SCHEMA),
    "changed_files": CHANGED_FILES_SCHEMA,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted trailing columns are null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[name].items()
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every table to ``folder`` as Parquet. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def add_part_file(folder: Path, name: str, rows: Iterable[tuple]) -> Path:
    """Append rows to a table by writing a new part file to its directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(os.listdir(table_dir))}.parquet"
    pq.write_table(build_arrow_table(name, rows), part_path)
    return part_path


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return _to_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))


def write_folder_delivery(folder: Path, data_dir: str) -> str:
    """Unpack the packed delivery in ``data_dir`` into raw files under ``folder``."""
    for table in FILE_TABLES:
        for file_path, modified_at, text in read_table_rows(data_dir, table):
            path = folder / file_path
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.encode())
            os.utime(path, (modified_at.replace(tzinfo=UTC).timestamp(),) * 2)
    lines = sorted(read_table_rows(data_dir, "airport_lines"))
    (folder / "airports.csv").write_bytes(
        "".join(f"{text}\n" for _, text in lines).encode()
    )
    return str(folder)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return (
        _to_tuples(result) if isinstance(result, pa.Table) else list(map(tuple, result))
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order. Doubles may differ by ``tolerance``."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_pinned_job(name: str):
    """Look up a job by name, with its date and flight number pinned where applicable."""
    return getattr(pinned, name, None) or find_jobs()[name]


def run_selected_jobs(request, spark: SparkSession, data_dir: str) -> dict[str, Future]:
    """Run the jobs used by the module's selected tests and return futures keyed by job name.

    Scheduling overhead dominates on small data, so the jobs run concurrently.
    """
    cases = (item for item in request.session.items if item.module is request.module)
    job_names = {
        case.callspec.params["name"] for case in cases if "name" in case.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda job: job(spark, data_dir).toArrow(), get_pinned_job(name)
            )
            for name in sorted(job_names)
        }


def final_plan(result: DataFrame) -> str:
    """Execute the query and return its final physical plan, including AQE changes."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override Spark session config values."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_after(monkeypatch, owner: object, method: str, when=lambda *args: True):
    """Inject a crash after ``method`` completes a call whose arguments satisfy ``when``."""
    original = getattr(owner, method)

    def call_then_crash(*args, **kwargs):
        result = original(*args, **kwargs)
        if when(*args):
            raise SimulatedCrash("stopped on purpose")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, call_then_crash)
        yield


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-12, abs_tol=tolerance
        )
    return actual == expected
