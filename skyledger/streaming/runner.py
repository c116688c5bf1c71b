"""Shared runner for all Structured Streaming jobs.

Each job stores its checkpoint and its tables in one directory. Spark replays an incomplete batch
with the same batch ID and the same rows, and all table writes are keyed by batch ID, so restarting
a job with the same output directory neither loses nor duplicates data. No job sets a watermark:
rows can arrive arbitrarily late and must still be counted.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Keep aggregation state in RocksDB rather than on the heap, and checkpoint it incrementally.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and maximum number of new files per micro-batch.

    If ``every`` is set, for example to ``"20 minutes"``, the query runs until it is stopped.
    Otherwise it processes all available data and terminates.
    """

    every: str | None = None
    files_per_batch: int | None = None


RUN_ONCE = Pace()


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    trigger_config: Pace,
) -> None:
    """Run the query, calling ``write_batch`` with each batch of new or updated rows and its ID."""
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .trigger(**trigger)
    )
    # A query copies the session config on start, so the caller's config can be restored right away.
    conf = stream.sparkSession.conf
    unset_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_SETTINGS[key])
        query = writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()
