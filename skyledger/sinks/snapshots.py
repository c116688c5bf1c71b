"""JSON snapshots: full tables as flat records with explicit nulls, published atomically."""

import json
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    lit,
    rtrim,
    struct,
    to_json,
)

from skyledger import filesystem
from skyledger.schemas import SNAPSHOT_SCHEMAS, Schema, to_ddl
from skyledger.sources.records import OTHER_FIELDS_COLUMN, Records, read_json_records
from skyledger.workspace import run_concurrently

# Number of decimal places for published doubles.
DECIMALS = 10
# Limit array size because a reader must load each JSON array in a single task.
RECORDS_PER_ARRAY = 20_000
# Limit file size because compressed files are not splittable.
_RECORDS_PER_COMPRESSED_FILE = 500_000

# By default Spark omits null fields and truncates timestamps to milliseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Callback that writes one snapshot to the given path.
Writer = Callable[[str], None]


def write_json(records: Records, path: str, compression: str = "none") -> None:
    """Overwrite ``path`` with JSON Lines, preserving row order."""
    options = {"compression": compression}
    if compression != "none":
        options["maxRecordsPerFile"] = str(_RECORDS_PER_COMPRESSED_FILE)
    if records.further:
        _to_json_objects(records).write.options(**options).mode("overwrite").text(path)
    else:
        declared_df = round_doubles(records.rows.drop(OTHER_FIELDS_COLUMN))
        declared_df.write.options(**JSON_OPTIONS, **options).json(
            path, mode="overwrite"
        )


def write_json_arrays(records: Records, path: str) -> None:
    """Overwrite ``path`` with one JSON array per file, with file names that sort in row order."""
    array_size = RECORDS_PER_ARRAY
    spark = records.rows.sparkSession

    def wrap_in_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_count = 0
        for batch in batches:
            lines = []
            for text in batch["text"].to_pylist():
                lines.append(("," if record_count % array_size else "[") + text)
                record_count += 1
                if record_count % array_size == 0:
                    lines.append("]")
            yield pa.record_batch({"text": pa.array(lines, pa.string())})
        if record_count % array_size:
            yield pa.record_batch({"text": ["]"]})

    lines = _to_json_objects(records).mapInArrow(wrap_in_arrays, "text string")
    lines.write.mode("overwrite").option("maxRecordsPerFile", array_size + 1).text(path)
    for part_path in filesystem.glob(spark, f"{path}/part-*.txt"):
        partition, file_no = re.search(
            r"part-(\d+)-[^/]*c(\d+)\.txt$", part_path
        ).groups()
        target_path = f"{path}/part-{partition:0>7}-{file_no:0>6}.json"
        filesystem.rename(spark, part_path, target_path)
        # Spark writes a file for the first partition even if it is empty.
        if int(partition) == 0 and filesystem.size(spark, target_path) == 0:
            filesystem.write_marker(spark, target_path, "[]\n")


def write_parquet(records: Records, path: str) -> None:
    """Overwrite ``path`` with Parquet and a sidecar file of the schema and extra field types."""
    records.rows.write.parquet(path, mode="overwrite")
    metadata = {"columns": records.rows.schema.toDDL(), "further": records.further}
    filesystem.write_marker(
        records.rows.sparkSession, f"{path}/_FIELDS", json.dumps(metadata)
    )


def round_doubles(df: DataFrame) -> DataFrame:
    """Round all double columns to the published precision."""
    double_columns = (name for name, dtype in df.dtypes if dtype == "double")
    return df.withColumns({name: bround(name, DECIMALS) for name in double_columns})


def _to_json_objects(records: Records) -> DataFrame:
    """Serialize records as flat JSON in a ``text`` column. Declared fields override extra ones."""
    declared_json = to_json(
        struct(*records.rows.drop(OTHER_FIELDS_COLUMN).columns), JSON_OPTIONS
    )
    extra_fields = (
        concat(
            lit(f",{json.dumps(name)}:"),
            coalesce(col(OTHER_FIELDS_COLUMN)[name], lit("null")),
        )
        for name in records.further
        if name == OTHER_FIELDS_COLUMN or name not in records.rows.columns
    )
    # Declared fields are scalars, so the object ends with exactly one closing brace.
    json_text = concat(rtrim(declared_json, lit("}")), *extra_fields, lit("}"))
    return round_doubles(records.rows).select(json_text.alias("text"))


@dataclass(frozen=True)
class SnapshotStore:
    """A store of named snapshots under one root directory.

    Each snapshot alternates between the directories ``<name>/a`` and ``<name>/b``, and
    ``current.json`` points to the live one. The pointer is updated only after all new snapshots
    are written, so readers see a consistent set during a publish and after a failed one.
    """

    spark: SparkSession
    root: str

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically publish the given tables as JSON, leaving other snapshots unchanged."""
        writers = {
            name: partial(write_json, Records.of(df)) for name, df in tables.items()
        }
        self.publish_with(writers)

    def publish_with(self, writers: Mapping[str, Writer]) -> None:
        """Like :meth:`publish`, but with custom writers for any format."""
        live_dirs = self._live_folders()
        standby_dirs = {
            name: f"{name}/b" if live_dirs.get(name) == f"{name}/a" else f"{name}/a"
            for name in writers
        }
        write_tasks = [
            partial(writers[name], f"{self.root}/{standby_dirs[name]}")
            for name in standby_dirs
        ]
        run_concurrently(self.spark, *write_tasks)
        filesystem.write_marker(
            self.spark, self._pointer, json.dumps(live_dirs | standby_dirs, indent=2)
        )

    def read(self, name: str, schema: Schema | None = None) -> DataFrame | None:
        """Read the declared fields of a JSON Lines snapshot, or return None if it doesn't exist.

        Falls back to ``<name>.json``, in any JSON layout, for snapshots written by other tools.
        """
        schema = schema or SNAPSHOT_SCHEMAS[name]
        if folder := self._live_folders().get(name):
            return self.spark.read.json(
                f"{self.root}/{folder}", to_ddl(schema), mode="FAILFAST"
            )
        fallback_df = self.read_whole(name, schema)
        return None if fallback_df is None else fallback_df.select(*schema)

    def read_whole(self, name: str, schema: Schema) -> DataFrame | None:
        """Like :meth:`read`, but accept any JSON layout and add ``place`` and ``otherFields``."""
        path = f"{self.root}/{self._live_folders().get(name, f'{name}.json')}"
        if not filesystem.exists(self.spark, path):
            return None
        return read_json_records(self.spark, path, schema)

    def read_parquet(self, name: str) -> Records | None:
        """Read a snapshot written by :func:`write_parquet`, or return None if it doesn't exist."""
        folder = self._live_folders().get(name)
        if folder is None:
            return None
        path = f"{self.root}/{folder}"
        metadata = json.loads(filesystem.read_marker(self.spark, f"{path}/_FIELDS"))
        df = self.spark.read.schema(metadata["columns"]).parquet(path)
        return Records(df, metadata["further"])

    @property
    def _pointer(self) -> str:
        return f"{self.root}/current.json"

    def _live_folders(self) -> dict[str, str]:
        return json.loads(filesystem.read_marker(self.spark, self._pointer) or "{}")
