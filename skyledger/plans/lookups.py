"""Ticket and passenger manifest lookups for one flight number, all of them, or a request log."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod

from skyledger import filesystem
from skyledger.functions.numbers import integer_literal, is_integer_text
from skyledger.operators.joins import (
    salt_buckets_per_key,
    salted_join,
    skew_join,
    task_count,
)
from skyledger.operators.numbering import number_rows, number_within
from skyledger.operators.picking import latest_per_key
from skyledger.plans.blocks import (
    get_distinct_bookings,
    repartition_by_booking,
    current_seats,
    join_passengers,
    with_age,
)
from skyledger.schemas import RECORD_SCHEMAS
from skyledger.sinks.tables import replace_table
from skyledger.sources.feeds import rename_to_feed_columns
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import resolve_output_dir

# The seat shown for a passenger who holds no ticket for the flight.
NO_SEAT = "N/A"

# The manifests table is hash-partitioned by flight number. The number of buckets equals the task
# count for the stored tickets.
_MANIFEST_TABLE = "flight_manifests"

# Surnames sort by code point, without normalization: Zapata, de Paz, Álvarez.
MANIFEST_ORDER = ["last_name", "passenger_seq"]


def filter_by_flight_number(df: DataFrame, flight: str) -> DataFrame:
    """Filter by a raw flight number such as ``07400``. Raise ValueError if it is not an integer."""
    return df.where(col("flight_number") == integer_literal(flight))


def flight_tickets(tickets: DataFrame, flight: str) -> DataFrame:
    """Return a flight number's tickets with all columns and their ``position`` in file order."""
    return number_rows(filter_by_flight_number(tickets, flight), ["ticket_seq"])


def get_seated_passengers(
    tickets: DataFrame, passengers: DataFrame, flight: str
) -> DataFrame:
    """Return a flight number's full passenger records with their latest ``seat_number``."""
    seats = current_seats(filter_by_flight_number(tickets, flight)).select(
        "passenger_id", "seat_number"
    )
    return skew_join(passengers, seats, "passenger_id")


def build_flight_manifest(
    tickets: DataFrame, passengers: DataFrame, flight: str
) -> DataFrame:
    """Return the rows of :func:`get_seated_passengers` with their ``position`` in surname order."""
    return number_rows(
        get_seated_passengers(tickets, passengers, flight), MANIFEST_ORDER
    )


def with_seat_number(
    passengers: DataFrame, tickets: DataFrame, flight: str
) -> DataFrame:
    """Add each passenger's latest ``seat_number`` on a flight, or NO_SEAT if they have no ticket."""
    seats = current_seats(filter_by_flight_number(tickets, flight)).select(
        "passenger_id", "seat_number", "ticket_count"
    )
    return skew_join(passengers, seats, "passenger_id", "left").selectExpr(
        *passengers.columns,
        f"if(ticket_count IS NULL, '{NO_SEAT}', seat_number) AS seat_number",
    )


def tickets_by_flight(spark: SparkSession, data_dir: str, flight: str) -> DataFrame:
    """Look up all tickets of one flight number, in file order."""
    matching_tickets = flight_tickets(read_table(spark, data_dir, "tickets"), flight)
    return rename_to_feed_columns(matching_tickets, "tickets").select(
        "position", *RECORD_SCHEMAS["tickets"]
    )


def passenger_manifest(
    spark: SparkSession, data_dir: str, flight: str, as_of: date | None = None
) -> DataFrame:
    """List one flight number's passengers with age and seat, numbered in surname order."""
    tickets, passengers = read_tables(spark, data_dir, "tickets", "passengers")
    manifest = with_age(build_flight_manifest(tickets, passengers, flight), as_of)
    return rename_to_feed_columns(manifest, "passengers").selectExpr(
        "position", *RECORD_SCHEMAS["passengers"], "age", "seat_number AS seatNumber"
    )


def lookup_seats(spark: SparkSession, data_dir: str, flight: str) -> DataFrame:
    """Look up every passenger's seat on one flight, defaulting to NO_SEAT if they have no ticket."""
    passengers_with_seats = with_seat_number(
        *read_tables(spark, data_dir, "passengers", "tickets"), flight
    )
    return passengers_with_seats.select("passenger_seq", "passenger_id", "seat_number")


def build_bucketed_manifests(
    tickets: DataFrame,
    passengers: DataFrame,
    num_buckets: int,
    as_of: date | None = None,
) -> DataFrame:
    """Build the manifests of all flight numbers, clustered by ``bucket`` and then flight number."""
    passenger_cols = ["passenger_seq", "passenger_id", "last_name", "age"]
    seats = _get_all_latest_seats(tickets)
    manifests = join_passengers(
        seats, with_age(passengers, as_of).select(*passenger_cols), probe=tickets
    )
    bucketed = manifests.withColumn("bucket", _bucket_id("flight_number", num_buckets))
    flight_keys = ["bucket", "flight_number"]
    return (
        number_within(
            bucketed,
            flight_keys,
            MANIFEST_ORDER,
            cluster_by=["bucket"],
            clusters=num_buckets,
        )
        .select(*flight_keys, "position", *passenger_cols, "seat_number")
        .sortWithinPartitions(*flight_keys, "position")
    )


def _get_all_latest_seats(tickets: DataFrame) -> DataFrame:
    booking_keys = ["flight_number", "passenger_id"]
    num_tasks = task_count(tickets)
    salt_buckets = salt_buckets_per_key(tickets, booking_keys)
    if salt_buckets is not None:
        # Deduplicate hot booking keys first, or a single task would sort all of a key's tickets.
        latest_hot_tickets = latest_per_key(
            tickets.where(salt_buckets > 1), booking_keys, ["ticket_seq"]
        )
        tickets = tickets.where(salt_buckets == 1).unionByName(latest_hot_tickets)
    return current_seats(repartition_by_booking(tickets, num_tasks)).select(
        *booking_keys, "seat_number"
    )


def _bucket_id(flight_number: Column | str, num_buckets: int) -> Column:
    return pmod(F.hash(flight_number), num_buckets)


def all_flight_manifests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write all manifests to a table partitioned for lookups by flight number."""
    tickets, passengers = read_tables(spark, data_dir, "tickets", "passengers")
    num_buckets = task_count(tickets)
    manifests = build_bucketed_manifests(tickets, passengers, num_buckets, as_of)
    path = f"{resolve_output_dir(spark, output_dir)}/{_MANIFEST_TABLE}"
    written_df = replace_table(manifests, path, ["bucket"], rebalance=False)
    filesystem.write_marker(spark, f"{path}/_BUCKETS", str(num_buckets))
    return written_df.drop("bucket")


def list_stored_manifest(spark: SparkSession, data_dir: str, flight: str) -> DataFrame:
    """Look up one manifest in the output of all_flight_manifests, reading only its bucket."""
    path = f"{data_dir}/{_MANIFEST_TABLE}"
    num_buckets = filesystem.read_marker(spark, f"{path}/_BUCKETS")
    if num_buckets is None:
        raise FileNotFoundError(f"No table of manifests has been written in {data_dir}")
    bucket = _bucket_id(integer_literal(flight), int(num_buckets))
    bucket_df = spark.read.parquet(path).where(col("bucket") == bucket)
    return filter_by_flight_number(bucket_df, flight).drop("bucket").orderBy("position")


def summarize_responses(
    requests: DataFrame, tickets: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Return the status, row count, and first and last passenger of each request's response.

    Each distinct response is aggregated once, regardless of its size or how often it is requested.
    """
    is_valid = expr("endpoint IN ('tickets', 'manifest')") & is_integer_text(
        col("flight_param")
    )
    parsed_requests = requests.withColumn("valid", is_valid).selectExpr(
        "request_id",
        "endpoint",
        "valid",
        "if(valid, try_cast(flight_param AS bigint), NULL) AS flight_number",
    )
    responses = _summarize_ticket_responses(parsed_requests, tickets).union(
        _summarize_manifest_responses(parsed_requests, tickets, passengers)
    )
    return skew_join(
        parsed_requests.distinct(), responses, ["endpoint", "flight_number"], "left"
    ).selectExpr(
        "request_id",
        "if(valid, if(row_count > 0, 'ok', 'empty'), 'invalid') AS status",
        "if(valid, coalesce(row_count, 0), NULL) AS row_count",
        "first_passenger_id",
        "last_passenger_id",
    )


def _filter_requested_tickets(
    tickets: DataFrame, requests: DataFrame, endpoint: str
) -> DataFrame:
    flight_numbers = (
        requests.where(f"endpoint = '{endpoint}'").select("flight_number").distinct()
    )
    return salted_join(
        tickets, flight_numbers, "flight_number", "semi", spread_by="passenger_id"
    )


def _summarize_ticket_responses(requests: DataFrame, tickets: DataFrame) -> DataFrame:
    requested_tickets = _filter_requested_tickets(tickets, requests, "tickets")
    return requested_tickets.groupBy("flight_number").agg(
        expr("'tickets' AS endpoint"),
        expr("count(*) AS row_count"),
        expr("min_by(passenger_id, ticket_seq) AS first_passenger_id"),
        expr("max_by(passenger_id, ticket_seq) AS last_passenger_id"),
    )


def _summarize_manifest_responses(
    requests: DataFrame, tickets: DataFrame, passengers: DataFrame
) -> DataFrame:
    sort_key_sql = f"struct(last_name IS NULL AS unnamed, {', '.join(MANIFEST_ORDER)})"
    passenger_stats = passengers.groupBy("passenger_id").agg(
        expr("count(*) AS records"),
        expr(f"min({sort_key_sql}) AS first_place"),
        expr(f"max({sort_key_sql}) AS last_place"),
    )
    return (
        join_passengers(
            get_distinct_bookings(
                _filter_requested_tickets(tickets, requests, "manifest")
            ),
            passenger_stats,
            probe=tickets,
        )
        .groupBy("flight_number")
        .agg(
            expr("'manifest' AS endpoint"),
            expr("sum(records) AS row_count"),
            expr("min_by(passenger_id, first_place) AS first_passenger_id"),
            expr("max_by(passenger_id, last_place) AS last_passenger_id"),
        )
    )


def answer_flight_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a log of ticket and manifest requests in one batch, validating each parameter."""
    return summarize_responses(
        *read_tables(spark, data_dir, "flight_requests", "tickets", "passengers")
    )
