"""Read the raw text of a delivery from a directory tree or from packed Parquet tables.

Both layouts produce the same DataFrames, so every job runs on either. Access is read-only.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    first,
    lit,
    make_valid_utf8,
    min_by,
    posexplode_outer,
    regexp_replace,
    split,
    url_decode,
)

from skyledger import filesystem
from skyledger.functions.csv import split_csv
from skyledger.schemas import FILES_SCHEMA, LINES_SCHEMA, Schema, to_ddl
from skyledger.sources.listing import list_files
from skyledger.sources.tables import build_file_stream_reader, stream_table
from skyledger.workspace import Materializer, materialize

# Each feed's packed table, and the single file that may be delivered instead of its directory.
PACKED_TABLES = {
    "flights": "flight_files",
    "airports": "airport_lines",
    "aircrafts": "aircraft_files",
    "passengers": "passenger_files",
    "tickets": "ticket_files",
}
SINGLE_FILES = {
    "airports": "airports.csv",
    "aircrafts": "aircrafts.xml",
    "passengers": "passengers.yaml",
    "tickets": "tickets.csv",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Default micro-batch limit for raw files, since each batch's paths are collected to the driver.
_FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Delivery(ABC):
    """The five feeds of one delivery: flights, airports, aircrafts, passengers and tickets."""

    spark: SparkSession
    root: str

    @abstractmethod
    def files(self, feed: str) -> DataFrame:
        """Return one row per file: root-relative ``file_path``, ``modified_at`` and ``file_text``."""

    def lines(self, feed: str) -> DataFrame:
        """Return one row per line of a CSV feed, with the columns of :func:`split_csv_lines`."""
        return split_csv_lines(self.files(feed))

    def overlooked_files(self, feed: str) -> DataFrame:
        """Return the files that Spark's scans skip, for reports that must cover every file.

        These are either ``hidden`` or empty, and have the columns of :meth:`files` with no text.
        """
        return self.spark.createDataFrame(
            [], f"{to_ddl(FILES_SCHEMA)}, hidden boolean"
        ).where("false")


class IncrementalDelivery(Delivery):
    """A delivery that receives new files over time and can be read as a stream."""

    @abstractmethod
    def arrivals(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame that picks up each new file of a feed once."""

    @abstractmethod
    def of_batch(self, batch_df: DataFrame, materializer: Materializer) -> Delivery:
        """Return a delivery limited to the files in one micro-batch of :meth:`arrivals`."""


def open_delivery(spark: SparkSession, root: str) -> IncrementalDelivery:
    """Open ``root`` as a packed delivery if it has a packed table, otherwise as a directory tree."""
    packed_paths = (f"{root}/{table}.parquet" for table in PACKED_TABLES.values())
    if any(filesystem.exists(spark, path) for path in packed_paths):
        return PackedDelivery(spark, root)
    return FolderDelivery(spark, root)


def split_csv_lines(files: DataFrame) -> DataFrame:
    """Split CSV files into rows of ``line_no`` and ``line_text``, each with its file's ``header``."""
    split_df = files.select(
        "file_path", "modified_at", split("file_text", r"\r?\n").alias("lines")
    )
    return (
        split_df.withColumn("header", split_csv(col("lines")[0]))
        .select("file_path", "modified_at", "header", posexplode_outer("lines"))
        .selectExpr(
            "file_path",
            "modified_at",
            "header",
            "pos + 1L AS line_no",
            "col AS line_text",
        )
    )


def repartition_for_parsing(files: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores, since parsing costs far more than scanning."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    is_small = files.rdd.getNumPartitions() <= 2 * parallelism
    return files.repartition(parallelism, "file_path") if is_small else files


def read_packed(
    spark: SparkSession, root: str, table: str, schema: Schema
) -> DataFrame:
    """Read a packed table of files or lines. Lines get the airports CSV as their ``file_path``."""
    df = spark.read.schema(to_ddl(schema)).parquet(f"{root}/{table}.parquet")
    if "file_path" in schema:
        return df
    return df.selectExpr(f"'{SINGLE_FILES['airports']}' AS file_path", "*")


@dataclass(frozen=True)
class DataFrameDelivery(Delivery):
    """A delivery backed by a DataFrame of files, which is returned for any requested feed."""

    given: DataFrame

    def files(self, feed: str) -> DataFrame:
        return self.given.select(*FILES_SCHEMA)


class PackedDelivery(IncrementalDelivery):
    """A delivery stored as one Parquet table per feed, with a row per file (per line for airports)."""

    def files(self, feed: str) -> DataFrame:
        return repartition_for_parsing(
            read_packed(self.spark, self.root, PACKED_TABLES[feed], FILES_SCHEMA)
        )

    def lines(self, feed: str) -> DataFrame:
        if feed == "airports":
            return read_packed(self.spark, self.root, PACKED_TABLES[feed], LINES_SCHEMA)
        return super().lines(feed)

    def arrivals(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        return stream_table(
            self.spark, self.root, PACKED_TABLES[feed], files_per_batch, FILES_SCHEMA
        )

    def of_batch(self, batch_df: DataFrame, materializer: Materializer) -> Delivery:
        return DataFrameDelivery(
            self.spark, self.root, repartition_for_parsing(batch_df)
        )


@dataclass(frozen=True)
class FolderDelivery(IncrementalDelivery):
    """A delivery of raw files: ``flights/YYYY/MM/``, plus a directory or file per other feed.

    ``only`` restricts reads to the given paths. ``keep`` materializes intermediate DataFrames.
    """

    only: Sequence[str] | None = None
    keep: Materializer = materialize

    def files(self, feed: str) -> DataFrame:
        reader = self.spark.read.schema(_BINARY_FILE_SCHEMA)
        return reader.load(
            self._paths(feed), "binaryFile", recursiveFileLookup=True
        ).select(
            self._below_root(col("_metadata.file_path")).alias("file_path"),
            _to_utc(col("modificationTime")).alias("modified_at"),
            make_valid_utf8(col("content").cast("string")).alias("file_text"),
        )

    def lines(self, feed: str) -> DataFrame:
        """Read lines by file block, splitting a large CSV across tasks while keeping line order."""
        text_df = self.spark.read.text(
            self._paths(feed), lineSep="\n", recursiveFileLookup=True
        )
        lines_df = self.keep(
            text_df.selectExpr(
                "_metadata.file_path AS uri",
                "_metadata.file_block_start AS block",
                "_metadata.file_modification_time AS modified",
                "monotonically_increasing_id() AS slot",
                r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
            )
        )
        file_window = Window.partitionBy("uri").orderBy("block")
        line_offset = F.sum("line_count").over(file_window) - col("line_count")
        blocks_df = self.keep(
            lines_df.groupBy("uri", "block", "modified")
            .agg(
                count("*").alias("line_count"),
                F.min("slot").alias("first_slot"),
                min_by("line_text", "slot").alias("first_line"),
            )
            .select(
                "uri",
                "block",
                self._below_root(col("uri")).alias("file_path"),
                _to_utc(col("modified")).alias("modified_at"),
                first("first_line").over(file_window).alias("header"),
                (line_offset + 1 - col("first_slot")).alias("shift"),
            )
            .withColumn("header", split_csv(col("header")))
        )
        return lines_df.join(blocks_df, ["uri", "block"]).selectExpr(
            "file_path", "modified_at", "header", "slot + shift AS line_no", "line_text"
        )

    def overlooked_files(self, feed: str) -> DataFrame:
        listing_df = list_files(self.spark, self.root, self._names(feed))
        return listing_df.selectExpr(
            "file_path",
            "modified_at",
            "'' AS file_text",
            "file_path RLIKE '(^|/)([.]|_[^/=]*(/|$))' AS hidden",
        ).where("hidden OR size = 0")

    def arrivals(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream only the paths of new files. Their contents are loaded by the batch readers."""
        reader = build_file_stream_reader(
            self.spark, _BINARY_FILE_SCHEMA, files_per_batch or _FILES_PER_BATCH
        )
        path_glob = f"{self.root}/{{{','.join(self._names(feed))}}}"
        return reader.load(path_glob, "binaryFile", recursiveFileLookup=True).select(
            "path"
        )

    def of_batch(self, batch_df: DataFrame, materializer: Materializer) -> Delivery:
        # Escape special characters, since Spark's readers treat paths as glob patterns.
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in batch_df.collect()
        ]
        if not paths:
            return DataFrameDelivery(
                self.spark,
                self.root,
                self.spark.createDataFrame([], to_ddl(FILES_SCHEMA)),
            )
        return replace(self, only=paths, keep=materializer)

    def _names(self, feed: str) -> list[str]:
        return [name for name in (feed, SINGLE_FILES.get(feed)) if name]

    def _paths(self, feed: str) -> list[str]:
        if self.only:
            return list(self.only)
        candidates = [f"{self.root}/{name}" for name in self._names(feed)]
        paths = [path for path in candidates if filesystem.exists(self.spark, path)]
        if not paths:
            raise FileNotFoundError(f"The delivery has no {' or '.join(candidates)}")
        return paths

    def _below_root(self, uri: Column) -> Column:
        root_pattern = (
            rf"\A[^:]+:(//[^/]*)?(/[^/]+){{{filesystem.depth(self.spark, self.root)}}}/"
        )
        # Escape plus signs, which url_decode would otherwise decode as spaces.
        return url_decode(
            regexp_replace(regexp_replace(uri, root_pattern, ""), r"\+", "%2B")
        )


def _to_utc(timestamp: Column) -> Column:
    return convert_timezone(None, lit("UTC"), timestamp.cast("timestamp_ntz"))
