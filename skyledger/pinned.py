"""Job wrappers that pin the as-of date and flight number to fixed values.

This makes results reproducible for regression tests and benchmarks. Scheduled runs call the
underlying jobs directly, which compute ages as of today. No other module imports this one.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import anomalies, imputation, segments
from skyledger.plans import (
    changes,
    enrichment,
    exports,
    lookups,
    merges,
    publishing,
    traffic,
    travel,
)
from skyledger.streaming import files, tickets

AS_OF_DATE = date(2024, 6, 15)
# In a non-leap year, the age of passengers born on 29 February increases on this date.
BIRTHDAY_DATE = date(2025, 3, 1)
FLIGHT_NUMBER = "07400"


def age_bands_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.age_bands_by_airline(spark, data_dir, as_of=AS_OF_DATE)


def all_flight_manifests(spark: SparkSession, data_dir: str, *args) -> DataFrame:
    return lookups.all_flight_manifests(spark, data_dir, *args, as_of=AS_OF_DATE)


def append_tickets_update_stats(spark: SparkSession, data_dir: str, *args) -> DataFrame:
    return merges.append_tickets_update_stats(spark, data_dir, *args, as_of=AS_OF_DATE)


def apply_delivery_changes(spark: SparkSession, data_dir: str, *args) -> DataFrame:
    return changes.apply_delivery_changes(spark, data_dir, *args, as_of=AS_OF_DATE)


def compare_snapshots(spark: SparkSession, data_dir: str, *args) -> DataFrame:
    return changes.compare_snapshots(spark, data_dir, *args, as_of=AS_OF_DATE)


def exchange_flat_snapshots(spark: SparkSession, data_dir: str, *args) -> DataFrame:
    return exports.exchange_flat_snapshots(spark, data_dir, *args, as_of=AS_OF_DATE)


def flag_unusual_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.flag_unusual_flights(spark, data_dir, as_of=AS_OF_DATE)


def flight_number_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.flight_number_stats(spark, data_dir, as_of=AS_OF_DATE)


def flights_enriched(spark: SparkSession, data_dir: str, *args) -> DataFrame:
    return enrichment.flights_enriched(spark, data_dir, *args, as_of=AS_OF_DATE)


def impute_passenger_age(spark: SparkSession, data_dir: str, *args) -> DataFrame:
    return imputation.impute_passenger_age(spark, data_dir, *args, as_of=AS_OF_DATE)


def lookup_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.lookup_seats(spark, data_dir, FLIGHT_NUMBER)


def passenger_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.passenger_ages(spark, data_dir, as_of=AS_OF_DATE)


def passenger_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.passenger_manifest(spark, data_dir, FLIGHT_NUMBER, as_of=AS_OF_DATE)


def publish_passengers(spark: SparkSession, data_dir: str, *args) -> DataFrame:
    return publishing.publish_passengers(spark, data_dir, *args, as_of=AS_OF_DATE)


def publish_whole_records(spark: SparkSession, data_dir: str, *args) -> DataFrame:
    return exports.publish_whole_records(spark, data_dir, *args, as_of=AS_OF_DATE)


def refresh_birthday_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.refresh_birthday_changes(spark, data_dir, as_of=BIRTHDAY_DATE)


def refresh_new_flights(
    spark: SparkSession, data_dir: str, *args, **options
) -> DataFrame:
    return files.refresh_new_flights(
        spark, data_dir, *args, as_of=AS_OF_DATE, **options
    )


def refresh_snapshots(spark: SparkSession, data_dir: str, *args) -> DataFrame:
    return publishing.refresh_snapshots(spark, data_dir, *args, as_of=AS_OF_DATE)


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.route_traffic(spark, data_dir, as_of=AS_OF_DATE)


def segment_passengers(spark: SparkSession, data_dir: str, *args) -> DataFrame:
    return segments.segment_passengers(spark, data_dir, *args, as_of=AS_OF_DATE)


def stream_flight_stats(
    spark: SparkSession, data_dir: str, *args, **options
) -> DataFrame:
    return tickets.stream_flight_stats(
        spark, data_dir, *args, as_of=AS_OF_DATE, **options
    )


def tickets_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.tickets_by_flight(spark, data_dir, FLIGHT_NUMBER)
