"""Sink for ticket files, shared by streaming and batch ingestion."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyledger.schemas import OTHER_FIELDS_SCHEMA, SNAPSHOT_SCHEMAS, Schema
from skyledger.sinks.quarantine import QUARANTINE_SCHEMA, build_quarantine_rows
from skyledger.sinks.tables import BatchTable
from skyledger.sources.entries import IS_LOADED, IS_FAILED, filter_loaded
from skyledger.workspace import run_concurrently

LOAD_LOG_SCHEMA: Schema = {
    "file_path": "string",
    "ticket_count": "bigint",
    "rejected_lines": "bigint",
    "flight_count": "bigint",
    "unnumbered_tickets": "bigint",
}


class TicketStore:
    """Tables for accepted tickets, quarantined lines and a load log with one row per file."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        ticket_schema = {**SNAPSHOT_SCHEMAS["tickets"], **OTHER_FIELDS_SCHEMA}
        self.tickets = BatchTable(spark, f"{folder}/tickets", ticket_schema)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.load_log = BatchTable(spark, f"{folder}/load_log", LOAD_LOG_SCHEMA)

    def append(self, entries: DataFrame, batch_id: int) -> None:
        """Append the parsed entries of complete ticket files to all three tables as one batch."""
        tickets = filter_loaded(entries).withColumnRenamed("position", "line_no")
        run_concurrently(
            entries.sparkSession,
            partial(self.tickets.append, tickets, batch_id),
            partial(
                self.quarantine.append,
                build_quarantine_rows(entries, "tickets"),
                batch_id,
            ),
            partial(self.load_log.append, _build_load_log_rows(entries), batch_id),
        )


def _build_load_log_rows(entries: DataFrame) -> DataFrame:
    return entries.groupBy("file_path").agg(
        expr(f"count_if({IS_LOADED}) AS ticket_count"),
        expr(f"count_if({IS_FAILED}) AS rejected_lines"),
        expr(f"count(DISTINCT if({IS_LOADED}, flightNumber, NULL)) AS flight_count"),
        expr(f"count_if({IS_LOADED} AND flightNumber IS NULL) AS unnumbered_tickets"),
    )
