"""Join the ticket stream with the flight stream on flight number and a time window.

Without a watermark, Spark's stream-stream join would keep both streams in state indefinitely and
send all tickets for a hot key to one task. Instead, both streams are stored as tables, and each
micro-batch joins its new rows with only the relevant time partitions and flight number buckets of
the other side.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyledger.operators.joins import salted_join
from skyledger.plans.blocks import cast_flight_number_to_string
from skyledger.schemas import Schema
from skyledger.sinks.tables import NUM_BUCKETS, BatchTable
from skyledger.sources.tables import stream_table
from skyledger.streaming.runner import RUN_ONCE, Pace, run_stream
from skyledger.workspace import resolve_output_dir, run_concurrently

# A ticket matches flights loaded at most this many days after it is issued.
MATCH_WINDOW_DAYS = 365

_TICKETS_SCHEMA: Schema = {
    "ticket_seq": "bigint",
    "passenger_id": "string",
    "flight_number": "string",
    "issued_at": "timestamp_ntz",
    "period": "bigint",
}
_FLIGHTS_SCHEMA: Schema = {
    **dict.fromkeys(
        ["flight_number", "flight_year", "flight_month", "airline"], "string"
    ),
    "loaded_at": "timestamp_ntz",
    "period": "bigint",
}
MATCHES_SCHEMA: Schema = {
    "ticket_seq": "bigint",
    "passenger_id": "string",
    **dict.fromkeys(
        ["flight_number", "flight_year", "flight_month", "airline"], "string"
    ),
}


def _time_bucket_sql(timestamp_col: str) -> str:
    """Return SQL that assigns a timestamp to a period of MATCH_WINDOW_DAYS days.

    A flight's tickets always fall in the same period as the flight or in the previous one.
    """
    return f"floor(unix_date(date({timestamp_col})) / {MATCH_WINDOW_DAYS})"


def _match_tickets_to_flights(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    within_window = (
        f"loaded_at BETWEEN issued_at AND issued_at + INTERVAL {MATCH_WINDOW_DAYS} DAYS"
    )
    candidates = salted_join(
        tickets, flights, ["flight_number", "period"], spread_by="ticket_seq"
    )
    return candidates.where(within_window).select(*MATCHES_SCHEMA)


def _union_ticket_and_flight_streams(
    spark: SparkSession, data_dir: str, trigger_config: Pace
) -> DataFrame:
    """Union the ticket and flight streams, emitting each flight once per period it can match."""
    tickets = (
        cast_flight_number_to_string(
            stream_table(spark, data_dir, "tickets", trigger_config.files_per_batch)
        )
        .where("flight_number IS NOT NULL AND issued_at IS NOT NULL")
        .withColumn("period", expr(_time_bucket_sql("issued_at")))
        .select(*_TICKETS_SCHEMA)
    )
    period_sql = _time_bucket_sql("loaded_at")
    flights = (
        stream_table(spark, data_dir, "flights", trigger_config.files_per_batch)
        .where("flight_number IS NOT NULL AND loaded_at IS NOT NULL")
        .withColumn("period", expr(f"explode(array({period_sql} - 1, {period_sql}))"))
        .select(*_FLIGHTS_SCHEMA)
    )
    return tickets.unionByName(flights, allowMissingColumns=True)


def stream_match_tickets_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = RUN_ONCE,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Match tickets to flights by flight number and time window to disambiguate reused numbers."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/ticket_matches"
    partition_spec = ["period"], ["flight_number"], buckets
    tickets = BatchTable(spark, f"{job_dir}/tickets", _TICKETS_SCHEMA, *partition_spec)
    flights = BatchTable(spark, f"{job_dir}/flights", _FLIGHTS_SCHEMA, *partition_spec)
    matches = BatchTable(spark, f"{job_dir}/matches", MATCHES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            partial(tickets.append, batch_df.where("issued_at IS NOT NULL"), batch_id),
            partial(flights.append, batch_df.where("loaded_at IS NOT NULL"), batch_id),
        )
        new_tickets, new_flights = (
            table.read_batches([batch_id]) for table in (tickets, flights)
        )
        earlier_tickets = tickets.read_near(new_flights, before=batch_id)
        all_flights = flights.read_near(new_tickets, before=batch_id).union(new_flights)
        # Each match is emitted in the batch where the later of its two rows arrives.
        new_matches = _match_tickets_to_flights(new_tickets, all_flights).union(
            _match_tickets_to_flights(earlier_tickets, new_flights)
        )
        matches.append(new_matches, batch_id)

    run_stream(
        _union_ticket_and_flight_streams(spark, data_dir, pace),
        process_batch,
        job_dir,
        pace,
    )
    return matches.read()
