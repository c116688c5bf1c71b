"""Tables maintained incrementally from the ticket stream.

Joins run inside each micro-batch, where adaptive query execution (AQE) splits skewed keys. AQE is
not available in a stateful streaming plan.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from skyledger.operators.joins import salted_join
from skyledger.plans.blocks import current_seats, cast_flight_number_to_string
from skyledger.plans.enrichment import (
    aggregate_age_totals,
    aggregate_ticket_totals,
    with_mean_age,
)
from skyledger.schemas import STORED_SCHEMAS, Schema
from skyledger.sinks.tables import NUM_BUCKETS, BatchTable, KeyedTable
from skyledger.sources.tables import read_table, stream_table
from skyledger.streaming.runner import RUN_ONCE, Pace, run_stream
from skyledger.workspace import materialize, resolve_output_dir

FLIGHT_STATISTICS_SCHEMA: Schema = dict.fromkeys(
    ["flight_number", "ticket_count", "age_sum", "age_count", "last_ticket_seq"],
    "bigint",
)
CURRENT_SEATS_SCHEMA: Schema = {
    "flight_number": "bigint",
    "passenger_id": "string",
    "seat_number": "string",
    "ticket_seq": "bigint",
    "ticket_count": "bigint",
}
DISTINCT_TICKETS_SCHEMA: Schema = {
    name: sql_type
    for name, sql_type in STORED_SCHEMAS["tickets"].items()
    if name != "ticket_seq"
}
DAILY_SALES_SCHEMA: Schema = {
    "issue_date": "date",
    "airline": "string",
    "ticket_count": "bigint",
    "unseated_count": "bigint",
}


def stream_flight_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    pace: Pace = RUN_ONCE,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Incrementally update the passenger count and mean age for each flight number."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/flight_statistics"
    table = KeyedTable(
        spark,
        f"{job_dir}/statistics",
        FLIGHT_STATISTICS_SCHEMA,
        ["flight_number"],
        buckets,
    )
    age_totals = materialize(
        aggregate_age_totals(read_table(spark, data_dir, "passengers"), as_of)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = aggregate_ticket_totals(
            batch_df, age_totals, "max(ticket_seq) AS last_ticket_seq"
        )
        table.accumulate(totals, batch_id, maxima=["last_ticket_seq"])

    ticket_stream = stream_table(spark, data_dir, "tickets", pace.files_per_batch)
    run_stream(
        ticket_stream.select("ticket_seq", "flight_number", "passenger_id"),
        process_batch,
        job_dir,
        pace,
    )
    return with_mean_age(table.read()).selectExpr(
        "flight_number", "ticket_count AS passenger_count", "age", "last_ticket_seq"
    )


def stream_latest_seats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = RUN_ONCE,
) -> DataFrame:
    """Upsert each passenger's latest seat per flight number as tickets and reissues arrive."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/current_seats"
    table = KeyedTable(
        spark,
        f"{job_dir}/seats",
        CURRENT_SEATS_SCHEMA,
        ["flight_number", "passenger_id"],
    )
    seat_updates = current_seats(
        stream_table(spark, data_dir, "tickets", pace.files_per_batch)
    )
    run_stream(seat_updates, table.upsert, job_dir, pace)
    return table.read()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Nulls compare as equal.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. In a streaming query ``current_timestamp`` is the batch
    timestamp, even on replay, so a row is new if and only if its first-seen and last-seen
    timestamps are equal.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .where("is_new")
        .drop("is_new")
    )


def stream_dedupe_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = RUN_ONCE,
) -> DataFrame:
    """Deduplicate the ticket stream, regardless of how late a duplicate arrives."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/distinct_tickets"
    table = BatchTable(spark, f"{job_dir}/tickets", DISTINCT_TICKETS_SCHEMA)
    ticket_stream = stream_table(spark, data_dir, "tickets", pace.files_per_batch)
    run_stream(
        deduplicate_stream(ticket_stream.select(*DISTINCT_TICKETS_SCHEMA)),
        table.append,
        job_dir,
        pace,
    )
    return table.read()


def daily_sales(tickets: DataFrame, airlines: DataFrame) -> DataFrame:
    """Count tickets by issue date and airline.

    A ticket counts once for each airline that uses its flight number, or under a null airline if
    ``airlines`` has no match.
    """
    dated_tickets = cast_flight_number_to_string(tickets.where("issued_at IS NOT NULL"))
    return (
        salted_join(
            dated_tickets, airlines, "flight_number", "left", spread_by="issued_at"
        )
        .groupBy(expr("date(issued_at) AS issue_date"), "airline")
        .agg(
            expr("count(*) AS ticket_count"),
            expr("count_if(seat_number IS NULL) AS unseated_count"),
        )
    )


def stream_daily_ticket_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = RUN_ONCE,
) -> DataFrame:
    """Maintain daily ticket sales per airline, updating past days for late-arriving tickets."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/daily_sales"
    table = KeyedTable(
        spark, f"{job_dir}/sales", DAILY_SALES_SCHEMA, ["issue_date", "airline"]
    )
    flights = read_table(spark, data_dir, "flights")
    airlines = materialize(
        flights.select("flight_number", "airline").dropna().distinct()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.accumulate(daily_sales(batch_df, airlines), batch_id)

    ticket_stream = stream_table(spark, data_dir, "tickets", pace.files_per_batch)
    run_stream(
        ticket_stream.select("flight_number", "seat_number", "issued_at"),
        process_batch,
        job_dir,
        pace,
    )
    return table.read()
