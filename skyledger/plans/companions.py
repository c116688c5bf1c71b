"""Find passengers who travel together and flights with similar passenger manifests."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.components import (
    build_edges_by_keys,
    with_component,
    with_component_size,
)
from skyledger.operators.overlaps import find_overlapping_sets, find_similar_sets
from skyledger.plans.blocks import get_distinct_bookings, repartition_by_booking, held
from skyledger.sources.tables import read_table


def find_companion_pairs(tickets: DataFrame, min_shared: int) -> DataFrame:
    """Return all pairs of passenger ids that share at least ``min_shared`` flight numbers."""
    bookings = get_distinct_bookings(repartition_by_booking(tickets))
    members = bookings.selectExpr("passenger_id AS owner", "flight_number AS element")
    pairs = find_overlapping_sets(members, min_shared)
    return pairs.toDF("passenger_a", "passenger_b", "shared_flights", "overlap")


def co_traveller_pairs(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Find pairs of passengers who repeatedly appear on the same flights."""
    return find_companion_pairs(read_table(spark, data_dir, "tickets"), min_shared)


def assign_booking_parties(tickets: DataFrame) -> DataFrame:
    """Assign each passenger id to a party using connected components.

    Two passengers are linked if their tickets have the same flight number and issue time.
    """
    passenger_ids = (
        tickets.where("passenger_id IS NOT NULL").select("passenger_id").distinct()
    )
    edges = build_edges_by_keys(
        held(tickets), "passenger_id", ["flight_number", "issued_at"]
    )
    parties = with_component_size(
        with_component(passenger_ids, "passenger_id", edges), "passenger_id"
    )
    return parties.toDF("passenger_id", "party_id", "party_size")


def travel_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group passengers who are linked, directly or transitively, by booking together."""
    return assign_booking_parties(read_table(spark, data_dir, "tickets"))


def find_similar_flight_pairs(
    tickets: DataFrame, threshold: float, min_passengers: int
) -> DataFrame:
    """Return the flight number pairs whose passenger sets have Jaccard similarity >= ``threshold``."""
    bookings = get_distinct_bookings(repartition_by_booking(tickets))
    members = bookings.selectExpr("flight_number AS owner", "passenger_id AS element")
    pairs = find_similar_sets(members, threshold, min_passengers)
    return pairs.toDF("flight_a", "flight_b", "shared_passengers", "similarity")


def similar_manifests(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, min_passengers: int = 5
) -> DataFrame:
    """Find flight numbers with largely the same passengers, such as tour groups or duplicate loads."""
    return find_similar_flight_pairs(
        read_table(spark, data_dir, "tickets"), threshold, min_passengers
    )
