"""Distributed file listing that traverses a directory tree breadth-first on the executors."""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger import filesystem
from skyledger.workspace import materialize_with_metric

_FILE_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


def list_files(
    spark: SparkSession, root: str, relative_paths: Sequence[str]
) -> DataFrame:
    """Recursively list the files at ``relative_paths`` under ``root``.

    Returns ``file_path``, ``modified_at`` and ``size``. Unlike a Spark scan, this includes empty
    and hidden files. ``root`` must be accessible to PyArrow.
    """
    uri = filesystem.qualify_path(spark, root).replace("s3a://", "s3://", 1)

    def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root_path = fs.FileSystem.from_uri(uri)
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            path_info = arrow_fs.get_file_info(f"{root_path}/{path}")
            selector = fs.FileSelector(path_info.path, allow_not_found=True)
            file_infos = (
                [path_info] if path_info.is_file else arrow_fs.get_file_info(selector)
            )
            columns = [
                [info.path.removeprefix(f"{root_path}/") for info in file_infos],
                [info.mtime for info in file_infos],
                [info.size for info in file_infos],
                [info.type == fs.FileType.Directory for info in file_infos],
            ]
            yield pa.record_batch(columns, _FILE_LISTING_SCHEMA)

    schema = from_arrow_schema(_FILE_LISTING_SCHEMA, prefer_timestamp_ntz=True)
    pending_df = spark.range(1).select(
        explode(lit(list(relative_paths))).alias("file_path")
    )
    level_dfs, pending_count = [], len(relative_paths)
    while pending_count:
        repartitioned_df = pending_df.repartition(
            min(pending_count, spark.sparkContext.defaultParallelism)
        )
        listing_df = repartitioned_df.mapInArrow(list_level, schema)
        level_df, pending_count = materialize_with_metric(
            listing_df, "count_if(is_folder)"
        )
        level_dfs.append(level_df)
        pending_df = level_df.where("is_folder")
    return reduce(DataFrame.union, level_dfs).where("NOT is_folder").drop("is_folder")
