"""Quarantine for input that failed to load, stored with its source and reason for review."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from skyledger.schemas import Schema
from skyledger.sinks.tables import replace_table
from skyledger.sources.entries import IS_FAILED

QUARANTINE_SCHEMA: Schema = {
    "feed": "string",
    "file_path": "string",
    "position": "bigint",
    "status": "string",
    "reason": "string",
    "raw_text": "string",
}

_log = logging.getLogger(__name__)


def build_quarantine_rows(entries: DataFrame, feed: str) -> DataFrame:
    """Return a feed's unreadable files and rejected lines or records as quarantine rows."""
    return (
        entries.where(IS_FAILED)
        .selectExpr("*", f"'{feed}' AS feed")
        .select(*QUARANTINE_SCHEMA)
    )


def quarantine(entries: DataFrame, feed: str, output_dir: str) -> None:
    """Overwrite ``<output_dir>/quarantine/<feed>`` with the failed entries and log their count."""
    path = f"{output_dir}/quarantine/{feed}"
    observation = Observation()
    replace_table(
        build_quarantine_rows(entries, feed).observe(
            observation, expr("count(*) AS lost")
        ),
        path,
    )
    if failed_count := observation.get["lost"]:
        _log.info(
            "%d files or lines of the %s feed were not loaded; see %s",
            failed_count,
            feed,
            path,
        )
