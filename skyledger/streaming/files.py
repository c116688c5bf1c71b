"""Streaming file ingestion. Each new file is processed once, and later edits to it are ignored."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.joins import skew_join
from skyledger.plans.blocks import cast_flight_number_to_string
from skyledger.plans.enrichment import (
    aggregate_age_totals,
    enrich_flights,
    aggregate_ticket_totals,
)
from skyledger.plans.publishing import load_feeds
from skyledger.schemas import ENRICHED_FLIGHTS_SCHEMA
from skyledger.sinks.quarantine import QUARANTINE_SCHEMA, build_quarantine_rows
from skyledger.sinks.tables import BatchTable, replace_table
from skyledger.sinks.ticket_store import TicketStore
from skyledger.sources.delivery import open_delivery
from skyledger.sources.feeds import DETAIL_FEEDS, read_feed, to_stored_records
from skyledger.streaming.runner import RUN_ONCE, Pace, run_stream
from skyledger.workspace import (
    materialize,
    resolve_output_dir,
    run_concurrently,
    temporary_tables,
)


def refresh_new_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    pace: Pace = RUN_ONCE,
) -> DataFrame:
    """Enrich flight files as they arrive and append them to a table partitioned by year and month.

    The other four feeds are read once, when the job starts.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/new_flights"
    flights_table = BatchTable(
        spark, f"{job_dir}/flights", ENRICHED_FLIGHTS_SCHEMA, ["year", "month"]
    )
    quarantine_table = BatchTable(
        spark, f"{job_dir}/quarantine/flights", QUARANTINE_SCHEMA
    )
    delivery = open_delivery(spark, data_dir)
    detail_entries = load_feeds(delivery, DETAIL_FEEDS, job_dir)
    airports, aircrafts, passengers, tickets = (
        to_stored_records(detail_entries[feed], feed) for feed in DETAIL_FEEDS
    )
    ticket_totals = materialize(
        cast_flight_number_to_string(
            aggregate_ticket_totals(tickets, aggregate_age_totals(passengers, as_of))
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark) as materializer:
            entries = materializer(
                read_feed(delivery.of_batch(batch_df, materializer), "flights")
            )
            flights = to_stored_records(entries, "flights")
            # A small batch's join keys are broadcast, which avoids shuffling the large lookup tables.
            batch_aircrafts, batch_ticket_totals = (
                skew_join(
                    lookup_df, flights.select(join_key).distinct(), join_key, "semi"
                )
                for lookup_df, join_key in (
                    (aircrafts, "aircraft_id"),
                    (ticket_totals, "flight_number"),
                )
            )
            enriched_df = enrich_flights(
                flights, airports, batch_aircrafts, batch_ticket_totals
            )
            run_concurrently(
                spark,
                partial(flights_table.append, enriched_df, batch_id),
                partial(
                    quarantine_table.append,
                    build_quarantine_rows(entries, "flights"),
                    batch_id,
                ),
            )

    run_stream(
        delivery.arrivals("flights", pace.files_per_batch), process_batch, job_dir, pace
    )
    return flights_table.read()


def stream_ticket_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = RUN_ONCE,
) -> DataFrame:
    """Ingest each ticket CSV file exactly once as it arrives, and return the load log of all files.

    The file stream source skips zero-byte files, so they are listed in ``empty_files`` once per run.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/ticket_files"
    store = TicketStore(spark, job_dir)
    delivery = open_delivery(spark, data_dir)
    empty_files = (
        delivery.overlooked_files("tickets").where("NOT hidden").select("file_path")
    )
    empty_files = replace_table(empty_files, f"{job_dir}/empty_files")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark) as materializer:
            entries = read_feed(delivery.of_batch(batch_df, materializer), "tickets")
            store.append(materializer(entries.drop("fieldNames")), batch_id)

    run_stream(
        delivery.arrivals("tickets", pace.files_per_batch), process_batch, job_dir, pace
    )
    load_log = store.load_log.read()
    unlogged_files = empty_files.join(load_log, "file_path", "anti")
    return load_log.unionByName(unlogged_files, allowMissingColumns=True).fillna(0)
