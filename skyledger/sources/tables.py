"""Read the stored tables, each a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from skyledger.schemas import STORED_SCHEMAS, Schema, to_ddl


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(to_ddl(STORED_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several stored tables and return them in the requested order."""
    return [read_table(spark, data_dir, name) for name in names]


def build_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Build a file stream reader that picks up new files regardless of their modification time.

    By default, Spark ignores files more than a week older than the newest one it has seen.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    schema: Schema | None = None,
) -> DataFrame:
    """Read a table as a stream, picking up Parquet files as they are added."""
    reader = build_file_stream_reader(
        spark, to_ddl(schema or STORED_SCHEMAS[name]), files_per_batch
    )
    # The file stream source rejects a single-file path, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
