"""Build the enriched flights table and the age and ticket statistics it depends on."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, try_divide

from skyledger.functions.dates import age_on
from skyledger.functions.numbers import round_half_even
from skyledger.operators.joins import skew_join
from skyledger.operators.numbering import number_rows, sort_rows
from skyledger.plans.blocks import (
    join_passengers,
    cast_flight_number_to_string,
    drop_null_flight_numbers,
    with_age,
    with_airport_details,
)
from skyledger.schemas import ENRICHED_FLIGHTS_SCHEMA
from skyledger.sinks.tables import replace_table
from skyledger.sources.feeds import FEEDS, rename_to_feed_columns
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import resolve_output_dir

_PUBLISHED_NAMES = {
    "ticket_count": "passengerCount",
    "aircraft_name": "name_x",
    "aircraft_type": "aircraftType",
    "origin_airport_name": "name_y",
    "origin_city": "originCity",
    "origin_country": "country_x",
    "origin_lat": "originLat",
    "origin_lon": "originLon",
    "destination_airport_name": "name",
    "destination_city": "destinationCity",
    "destination_country": "country_y",
    "destination_lat": "destinationLat",
    "destination_lon": "destinationLon",
}


def aggregate_age_totals(passengers: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute ``age_sum`` and ``age_count`` per passenger id.

    Every record of a duplicate id counts towards a flight's mean age. Joining tickets to these
    pre-aggregated totals gives that mean without fanning out the ticket rows.
    """
    return (
        with_age(passengers, as_of)
        .groupBy("passenger_id")
        .agg(expr("sum(age) AS age_sum"), expr("count(age) AS age_count"))
    )


def aggregate_ticket_totals(
    tickets: DataFrame, age_totals: DataFrame, *extra_aggregates: str
) -> DataFrame:
    """Compute ``ticket_count``, ``age_sum`` and ``age_count`` per flight number in one pass.

    ``age_totals`` comes from :func:`aggregate_age_totals`. The totals are additive across
    batches of tickets.
    """
    return (
        join_passengers(drop_null_flight_numbers(tickets), age_totals, "left")
        .groupBy("flight_number")
        .agg(
            expr("count(*) AS ticket_count"),
            expr("coalesce(sum(age_sum), 0) AS age_sum"),
            expr("coalesce(sum(age_count), 0) AS age_count"),
            *map(expr, extra_aggregates),
        )
    )


def with_mean_age(totals: DataFrame) -> DataFrame:
    """Add ``mean_age`` and the published ``age`` (rounded half to even), null if no age is known."""
    mean_age = try_divide("age_sum", "age_count")
    return totals.withColumns({"mean_age": mean_age, "age": round_half_even(mean_age)})


def enrich_flights(
    flights: DataFrame,
    airports: DataFrame,
    aircrafts: DataFrame,
    ticket_totals: DataFrame,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ticket statistics, aircraft, airports and distance to flights, in the published schema.

    ``ticket_totals`` comes from :func:`aggregate_ticket_totals`. Unmatched lookups leave nulls,
    including the passenger count. A duplicate aircraft id or airport code yields one row per
    matching record. The ``passthrough_cols`` of ``flights`` are appended last.
    """
    ticket_stats = with_mean_age(ticket_totals).select(
        "flight_number", "ticket_count", "age"
    )
    aircraft_details = aircrafts.select("aircraft_id", "aircraft_name", "aircraft_type")
    enriched = skew_join(
        flights, cast_flight_number_to_string(ticket_stats), "flight_number", "left"
    )
    enriched = skew_join(enriched, aircraft_details, "aircraft_id", "left")
    enriched = with_airport_details(
        enriched, airports, ["airport_name", "city", "country"]
    )
    published = rename_to_feed_columns(enriched, "flights").withColumnsRenamed(
        _PUBLISHED_NAMES
    )
    return published.select(*ENRICHED_FLIGHTS_SCHEMA, *passthrough_cols)


def enrich_stored_flights(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute the enriched flights from the stored tables, without writing them."""
    flights, airports, aircrafts, passengers, tickets = read_tables(
        spark, data_dir, *FEEDS
    )
    ticket_totals = aggregate_ticket_totals(
        tickets, aggregate_age_totals(passengers, as_of)
    )
    return enrich_flights(flights, airports, aircrafts, ticket_totals)


def sort_for_listing(enriched: DataFrame) -> DataFrame:
    """Sort by year, month and flight number as strings (``100`` precedes ``99``), nulls last."""
    return sort_rows(enriched, ["year", "month", "flightNumber"])


def flights_enriched(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write every stored flight with passenger count, mean age, aircraft, airports and distance."""
    listing = sort_for_listing(enrich_stored_flights(spark, data_dir, as_of))
    return replace_table(
        listing, f"{resolve_output_dir(spark, output_dir)}/flights_enriched"
    )


def order_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flight its position in the published listing, for pagination."""
    sort_cols = ["flight_year", "flight_month", "flight_number"]
    return number_rows(
        read_table(spark, data_dir, "flights").select(*sort_cols), sort_cols
    )


def passenger_ages(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Parse each stored passenger's Spanish-language birth date and compute their age."""
    passengers = with_age(read_table(spark, data_dir, "passengers"), as_of)
    return passengers.select("passenger_seq", "passenger_id", "born", "age")


def flight_number_stats(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute ticket, passenger and age statistics for each flight number that has tickets."""
    tickets, passengers = read_tables(spark, data_dir, "tickets", "passengers")
    ticket_totals = aggregate_ticket_totals(
        tickets,
        aggregate_age_totals(passengers, as_of),
        "count(DISTINCT passenger_id) AS distinct_passengers",
        "count_if(age_count IS NULL) AS unmatched_tickets",
    )
    return with_mean_age(ticket_totals).select(
        "flight_number",
        "ticket_count",
        "distinct_passengers",
        "unmatched_tickets",
        "age_count",
        "mean_age",
        "age",
    )


def find_flights_with_age_changes(
    tickets: DataFrame, passengers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find flight numbers with a passenger who is older on ``end_date`` than on ``start_date``."""
    age_totals = (
        with_age(passengers, start_date)
        .where("born IS NOT NULL")
        .withColumn("new_age", age_on("born", lit(end_date)))
        .groupBy("passenger_id")
        .agg(
            expr("count(*) AS age_count"),
            expr("sum(age) AS old_sum"),
            expr("sum(new_age) AS new_sum"),
            expr("count_if(new_age > age) AS birthdays"),
        )
    )
    return (
        join_passengers(drop_null_flight_numbers(tickets), age_totals)
        .groupBy("flight_number")
        .agg(
            round_half_even(expr("sum(old_sum) / sum(age_count)")).alias("age_before"),
            round_half_even(expr("sum(new_sum) / sum(age_count)")).alias("age_after"),
            expr("sum(birthdays) AS birthday_count"),
        )
        .where("birthday_count > 0")
    )


def refresh_birthday_changes(
    spark: SparkSession, data_dir: str, as_of: date | None = None, days: int = 1
) -> DataFrame:
    """Find flight numbers affected by birthdays in the last ``days`` days, for incremental updates."""
    as_of = as_of or date.today()
    tables = read_tables(spark, data_dir, "tickets", "passengers")
    return find_flights_with_age_changes(*tables, as_of - timedelta(days), as_of)
