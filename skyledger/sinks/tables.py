"""Parquet tables supporting overwrite, append or upsert. Each assumes a single writer."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, collect_set, expr, pmod, xxhash64

from skyledger import filesystem
from skyledger.operators.picking import latest_per_key
from skyledger.schemas import Schema, to_ddl
from skyledger.workspace import cached

# Sized for a table of a few gigabytes. Streaming jobs accept an override for larger tables.
NUM_BUCKETS = 16

# Regardless of session config, overwrite all partitions and write a _SUCCESS marker on commit.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def _build_overwrite_writer(
    rows: DataFrame,
    partition_by: Sequence[str],
    rebalance: bool = True,
    sort_by: Sequence[str] = (),
) -> DataFrameWriter:
    """Build an overwrite writer. Rebalancing avoids small files and splits skewed partitions."""
    if partition_by and rebalance:
        rows = rows.hint("rebalance", *partition_by)
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    return (
        rows.write.mode("overwrite")
        .options(**_WRITE_OPTIONS)
        .partitionBy(*partition_by)
    )


def _null_safe_filter_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi- or anti-join two DataFrames with unique keys, using null-safe equality."""
    other = other.selectExpr(*(f"{key} AS _other_{key}" for key in keys))
    return rows.join(
        other, expr(" AND ".join(f"{key} <=> _other_{key}" for key in keys)), how
    )


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the written table.

    It is read back with the schema of ``rows``, so a partition such as ``month=01`` stays a string.
    Disable ``rebalance`` if the rows are already clustered by partition.
    """
    _build_overwrite_writer(rows, partition_by, rebalance).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .to(rows.schema.toNullable())
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A table that supports overwriting individual partitions while leaving the rest unchanged.

    Spark deletes a partition before moving the new one in, so a crash in between would lose data.
    New partitions are therefore staged first, and :meth:`open` completes an interrupted overwrite
    from the staged copy.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str]

    def open(self, initial_rows: DataFrame) -> None:
        """Create the table from ``initial_rows`` if missing, or recover an interrupted write."""
        if not filesystem.exists(self.spark, f"{self.path}/_SUCCESS"):
            _build_overwrite_writer(initial_rows, self.partition_by).parquet(self.path)
        elif filesystem.read_marker(self.spark, self._state) == "staged":
            self._apply_staged()

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._scan(self.path)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        rows.hint("rebalance", *self.partition_by).write.parquet(
            self._staging, mode="overwrite"
        )
        filesystem.write_marker(self.spark, self._state, "staged")
        self._apply_staged()

    def _apply_staged(self) -> None:
        writer = self._scan(self._staging).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=list(self.partition_by))
        filesystem.write_marker(self.spark, self._state, "applied")

    def _scan(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(path)
            .select(*self.schema)
        )

    @property
    def _staging(self) -> str:
        return f"{self.path}_staged"

    @property
    def _state(self) -> str:
        return f"{self.path}/_STATE"


@dataclass(frozen=True)
class BatchTable:
    """An append-only table that stores each batch in a ``batch_id=<n>`` directory.

    A batch becomes visible once its write commits. Rewriting a batch ID overwrites that batch, so
    a job that retries its last step after a failure never duplicates rows.

    With ``bucket_by``, rows are also hash-partitioned into ``bucket=<n>`` directories and sorted
    by those columns. The number of ``buckets`` is fixed when the table is first written.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int = NUM_BUCKETS

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as one batch."""
        bucketed_df = self._with_bucket(rows.select(*self.schema))
        _build_overwrite_writer(
            bucketed_df, self._folders, sort_by=self.bucket_by
        ).parquet(self.folder(batch_id))

    def append_unseen(self, rows: DataFrame, batch_id: int) -> None:
        """Append the distinct rows not present in any earlier batch, using null-safe equality.

        The table itself serves as the deduplication state, which works best when batches touch few
        partitions.
        """
        distinct_df = rows.select(*self.schema).distinct()
        if not self.batch_ids(before=batch_id):
            self.append(distinct_df, batch_id)
            return
        with cached(distinct_df):
            existing_df = self.read_near(distinct_df, before=batch_id)
            self.append(
                _null_safe_filter_join(
                    distinct_df, existing_df, list(self.schema), "anti"
                ),
                batch_id,
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID below ``before``."""
        return self.read_batches(self.batch_ids(before))

    def read_near(self, rows: DataFrame, before: int) -> DataFrame:
        """Like :meth:`read`, but pruned to the partitions and buckets that ``rows`` maps to."""
        batch_ids = self.batch_ids(before)
        return self.read_batches(
            batch_ids, where=self.folders_of(rows) if batch_ids else None
        )

    def folders_of(self, rows: DataFrame) -> Column:
        """Build a literal filter that prunes a scan to the partitions and buckets of ``rows``."""
        partition_values = (
            self._with_bucket(rows).agg(*map(collect_set, self._folders)).first()
        )
        return reduce(
            and_,
            (
                col(name).isin(values)
                for name, values in zip(self._folders, partition_values)
            ),
        )

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the IDs of committed batches in ascending order."""
        markers = filesystem.glob(self.spark, f"{self.path}/batch_id=*/_SUCCESS")
        committed_ids = (
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        )

    def read_batches(
        self, batch_ids: Sequence[int], *extra_columns: str, where: Column | None = None
    ) -> DataFrame:
        """Read the given batches. ``batch_id`` can be selected through ``extra_columns``."""
        if not batch_ids:
            columns = (
                f"CAST(NULL AS {sql_type}) AS {name}"
                for name, sql_type in self.schema.items()
            )
            return self.spark.range(1).where("false").selectExpr(*columns)
        schema = {**self.schema, "bucket": "int"} if self.bucket_by else self.schema
        reader = self.spark.read.schema(to_ddl({**schema, "batch_id": "bigint"}))
        rows = reader.option("basePath", self.path).parquet(
            *map(self.folder, batch_ids)
        )
        return (rows if where is None else rows.where(where)).select(
            *self.schema, *extra_columns
        )

    def folder(self, batch_id: int) -> str:
        """Return the directory path of a batch."""
        return f"{self.path}/batch_id={batch_id}"

    @property
    def _folders(self) -> list[str]:
        return [*self.partition_by, *(["bucket"] if self.bucket_by else [])]

    @cached_property
    def _bucket_count(self) -> int:
        marker = f"{self.path}/_BUCKETS"
        if not filesystem.exists(self.spark, marker):
            filesystem.write_marker(self.spark, marker, str(self.buckets))
        return int(filesystem.read_marker(self.spark, marker))

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        if not self.bucket_by:
            return rows
        keys = (col(name).cast(self.schema[name]) for name in self.bucket_by)
        return rows.withColumn(
            "bucket", pmod(xxhash64(*keys), self._bucket_count).cast("int")
        )


class KeyedTable:
    """A merge-on-read table with one row per key, bucketed by key and updated by batch upserts.

    Changed keys are spread across all files, so copy-on-write would rewrite the whole table on
    each upsert. Instead, an upsert writes a delta that supersedes older rows with the same keys.
    Every REWRITE_EVERY-th upsert compacts the table, which caps the batches a read has to merge.

    Compaction also deletes batches older than the previous compaction, which no reader or replay
    still needs. It only deletes batches written by this instance, not those of earlier runs.
    """

    REWRITE_EVERY = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self.keys = list(keys)
        self._batches = BatchTable(
            spark, path, schema, bucket_by=self.keys, buckets=buckets
        )
        self._written: set[int] = set()

    def open(self, initial_rows: DataFrame) -> None:
        """Create the table from ``initial_rows`` if it doesn't exist."""
        if not self._batches.batch_ids():
            self.upsert(initial_rows, 0)

    def next_batch_id(self) -> int:
        """Return the ID following the last committed batch, or 0 for a new table."""
        return max(self._batches.batch_ids(), default=-1) + 1

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace ``rows`` by key. The latest batch ID can safely be replayed."""
        self._written.add(batch_id)
        if batch_id == 0 or batch_id % self.REWRITE_EVERY:
            self._batches.append(rows, batch_id)
            return
        with cached(rows):
            unchanged_df = _null_safe_filter_join(
                self.read(before=batch_id), rows, self.keys, "anti"
            )
            self._batches.append(unchanged_df.unionByName(rows), batch_id)
        for expired_id in [
            bid for bid in self._written if bid < batch_id - self.REWRITE_EVERY
        ]:
            filesystem.remove(self._batches.spark, self._batches.folder(expired_id))
            self._written.remove(expired_id)

    def accumulate(
        self, totals: DataFrame, batch_id: int, maxima: Sequence[str] = ()
    ) -> None:
        """Add ``totals`` to the stored running totals, taking the maximum for ``maxima`` columns.

        This builds on the table state before ``batch_id``, so replaying a batch is idempotent.
        """
        if not self._batches.batch_ids(before=batch_id):
            self.upsert(totals, batch_id)
            return
        agg_exprs = [
            expr(f"{'max' if name in maxima else 'sum'}({name}) AS {name}")
            for name in totals.columns
            if name not in self.keys
        ]
        with cached(totals):
            existing_df = _null_safe_filter_join(
                self.read(batch_id, near=totals), totals, self.keys, "semi"
            )
            self.upsert(
                existing_df.unionByName(totals).groupBy(*self.keys).agg(*agg_exprs),
                batch_id,
            )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table state just prior to batch ID ``before``.

        If ``near`` is given, the scan is pruned to the buckets that contain its keys.
        """
        where = None if near is None else self._batches.folders_of(near)
        batch_ids = self._batches.batch_ids(before)
        base_ids = [
            batch_id for batch_id in batch_ids if batch_id % self.REWRITE_EVERY == 0
        ][-1:]
        delta_ids = [
            batch_id for batch_id in batch_ids if not base_ids or batch_id > base_ids[0]
        ]
        base_df = self._batches.read_batches(base_ids, where=where)
        if not delta_ids:
            return base_df
        delta_df = self._batches.read_batches(delta_ids, "batch_id", where=where)
        latest_df = latest_per_key(delta_df, self.keys, ["batch_id"])
        return _null_safe_filter_join(
            base_df, latest_df, self.keys, "anti"
        ).unionByName(latest_df.drop("batch_id"))
