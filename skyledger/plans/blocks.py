"""Transformations shared by many reports.

Tickets are by far the largest table and reference a flight only by its number, so reports
aggregate them to one row per flight number before joining to flights. Flights that share a number
each match all of its tickets. For duplicate keys in a stored table, the *current* (latest) row is
the last one loaded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from skyledger.functions.dates import (
    age_on,
    as_of_or_current_date,
    month_index,
    parse_spanish_date,
)
from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.functions.geo import planar_distance, point_from_columns
from skyledger.functions.numbers import is_finite
from skyledger.operators.joins import salted_join, skew_join, task_count
from skyledger.operators.picking import latest_per_key

ROUTE_KEYS = ["origin_iata", "destination_iata"]


def with_parsed_birth_date(passengers: DataFrame) -> DataFrame:
    """Add ``born``, parsed from the Spanish ``birth_date``, or null if parsing fails."""
    return passengers.withColumn(
        "born", with_pushdown_barrier(parse_spanish_date("birth_date"))
    )


def with_age(passengers: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``born`` and ``age``, in completed years on ``as_of``, which defaults to today."""
    return with_parsed_birth_date(passengers).withColumn(
        "age", age_on("born", as_of_or_current_date(as_of))
    )


def current_passengers(passengers: DataFrame) -> DataFrame:
    """Return the latest row for each passenger id."""
    return latest_per_key(
        passengers.where("passenger_id IS NOT NULL"),
        ["passenger_id"],
        ["passenger_seq"],
    )


def get_latest_passenger_ages(
    passengers: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return ``passenger_id`` and ``age`` from each passenger's latest row."""
    return current_passengers(with_age(passengers, as_of)).select("passenger_id", "age")


def current_aircrafts(aircrafts: DataFrame) -> DataFrame:
    """Return the latest row for each aircraft id."""
    return latest_per_key(
        aircrafts.where("aircraft_id IS NOT NULL"), ["aircraft_id"], ["aircraft_seq"]
    )


def get_latest_airports(airports: DataFrame) -> DataFrame:
    """Return the latest row for each airport code."""
    return latest_per_key(
        airports.where("airport_iata IS NOT NULL"), ["airport_iata"], ["airport_seq"]
    )


def get_airports_with_finite_coordinates(airports: DataFrame) -> DataFrame:
    """Return the current airports whose latitude and longitude are both finite."""
    return get_latest_airports(airports).where(is_finite("lat") & is_finite("lon"))


def get_airports_with_valid_coordinates(airports: DataFrame) -> DataFrame:
    """Return the current airports whose latitude and longitude are within the valid ranges."""
    return get_latest_airports(airports).where("abs(lat) <= 90 AND abs(lon) <= 180")


def with_airport_details(
    routes: DataFrame, airports: DataFrame, detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Add both airports' coordinates and ``detail_cols``, and the planar ``distance``.

    The airport columns are prefixed with ``origin_`` or ``destination_``.
    """
    for role in ("origin", "destination"):
        prefixed_cols = (
            f"{name} AS {role}_{name}" for name in ("lat", "lon", *detail_cols)
        )
        airport_lookup = airports.selectExpr(
            f"airport_iata AS {role}_iata", *prefixed_cols
        )
        routes = skew_join(routes, airport_lookup, f"{role}_iata", "left")
    return routes.withColumn(
        "distance",
        planar_distance(
            point_from_columns("origin"), point_from_columns("destination")
        ),
    )


def cast_flight_number_to_string(df: DataFrame) -> DataFrame:
    """Cast a ticket-side ``flight_number`` to string, as in flights, so 7 won't match ``007``."""
    return df.withColumn("flight_number", expr("CAST(flight_number AS string)"))


def drop_null_flight_numbers(df: DataFrame) -> DataFrame:
    """Drop tickets or flights with a null flight number."""
    return df.where("flight_number IS NOT NULL")


def join_passengers(
    tickets: DataFrame,
    passengers: DataFrame,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join tickets, or rows derived from the tickets in ``probe``, on a salted passenger id."""
    return salted_join(
        tickets, passengers, "passenger_id", how, spread_by="flight_number", probe=probe
    )


def join_flights(
    tickets: DataFrame,
    flights: DataFrame,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join tickets, or rows derived from the tickets in ``probe``, on a salted flight number."""
    tickets, probe = cast_flight_number_to_string(
        tickets
    ), cast_flight_number_to_string(tickets if probe is None else probe)
    return salted_join(
        tickets, flights, "flight_number", how, spread_by="passenger_id", probe=probe
    )


def count_tickets_by_flight(tickets: DataFrame) -> DataFrame:
    """Return ``ticket_count`` per flight number, with the number cast to string."""
    counts = (
        drop_null_flight_numbers(tickets)
        .groupBy("flight_number")
        .agg(expr("count(*) AS ticket_count"))
    )
    return cast_flight_number_to_string(counts)


def with_ticket_count(flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add each flight's ``ticket_count``, 0 if it has no tickets."""
    flights_with_counts = skew_join(
        flights, count_tickets_by_flight(tickets), "flight_number", "left"
    )
    return flights_with_counts.fillna(0, "ticket_count")


def held(tickets: DataFrame) -> DataFrame:
    """Return the tickets with a non-null flight number and passenger id."""
    return tickets.where("flight_number IS NOT NULL AND passenger_id IS NOT NULL")


def repartition_by_booking(
    tickets: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Repartition tickets by flight number and passenger id into partitions of bounded size.

    Few tickets share both keys, so map-side aggregation before the shuffle would only use up memory.
    """
    return tickets.repartition(
        num_partitions or task_count(tickets), "flight_number", "passenger_id"
    )


def get_distinct_bookings(tickets: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``flight_number`` and ``passenger_id``."""
    return held(tickets).select("flight_number", "passenger_id").distinct()


def current_seats(tickets: DataFrame) -> DataFrame:
    """Return the latest seat, even if null, and the ticket count per flight number and passenger."""
    return (
        held(tickets)
        .groupBy("flight_number", "passenger_id")
        .agg(
            expr("max_by(seat_number, ticket_seq) AS seat_number"),
            expr("max(ticket_seq) AS ticket_seq"),
            expr("count(*) AS ticket_count"),
        )
    )


def filter_valid_months(flights: DataFrame) -> DataFrame:
    """Keep the flights with a valid year and month, and add a sequential ``month_index``."""
    index = month_index(col("flight_year"), col("flight_month"))
    return flights.withColumn("month_index", index).where("month_index IS NOT NULL")
