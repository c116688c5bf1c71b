"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives the executors that produced it, cuts the lineage of iterative jobs, and
gives the optimizer a true size to choose joins by.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from skyledger import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Evaluates a DataFrame once and returns a DataFrame backed by the stored result.
Materializer = Callable[[DataFrame], DataFrame]

# Unique per process, so cleanup can't delete another process's files.
_INTERMEDIATE_FOLDER = f"skyledger-steps-{uuid.uuid4().hex}"

_log = logging.getLogger(__name__)


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's shared directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new unique path in the shared directory."""
    if output_dir:
        return output_dir
    folder = f"{get_shared_root(spark)}/skyledger-output-{uuid.uuid4().hex}"
    _log.info("Writing to %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and return a DataFrame that reads the result."""
    return _write_and_read_back(
        f"{get_shared_root(rows.sparkSession)}/{_INTERMEDIATE_FOLDER}", rows
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`materialize` variant that deletes its tables on exit, for per-batch data."""
    folder = f"{get_shared_root(spark)}/{_INTERMEDIATE_FOLDER}/{uuid.uuid4().hex}"
    try:
        yield partial(_write_and_read_back, folder)
    finally:
        filesystem.remove(spark, folder)


def _write_and_read_back(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def cleanup_intermediate_tables(spark: SparkSession) -> None:
    """Delete the tables this process materialized. Call only after consuming all results."""
    filesystem.remove(spark, f"{get_shared_root(spark)}/{_INTERMEDIATE_FOLDER}")


def materialize_with_metric(
    rows: DataFrame, metric_expr: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and evaluate the SQL aggregate ``metric_expr`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, expr(f"{metric_expr} AS measure"))
    )
    return materialized_df, observation.get["measure"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs don't leave cores idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
