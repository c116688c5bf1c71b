"""Queries over the published snapshots: full listings and lookups by flight number.

``data_dir`` is the output directory of a refresh. Its Parquet entries are read if present, with a
fallback to the JSON under ``snapshots/``, which may have been written by another tool. Records are
returned in published order, with one column per field in the snapshot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, struct

from skyledger.operators.widening import expand_map_to_columns
from skyledger.plans.enrichment import sort_for_listing
from skyledger.plans.lookups import (
    MANIFEST_ORDER,
    filter_by_flight_number,
    get_seated_passengers,
)
from skyledger.plans.publishing import (
    feed_records,
    open_snapshots,
    read_published_entries,
)
from skyledger.schemas import LISTING_SCHEMAS
from skyledger.sinks.snapshots import round_doubles
from skyledger.sources.feeds import STORED_NAMES, rename_to_feed_columns
from skyledger.sources.records import OTHER_FIELDS_COLUMN, Records
from skyledger.workspace import materialize


def read_published_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published enriched flights, unsorted and without extra fields."""
    snapshots = open_snapshots(spark, data_dir)
    if read_published_entries(snapshots, "flights"):
        return snapshots.read("flights")
    return _read_json_snapshot(spark, data_dir, "flights").select(
        *LISTING_SCHEMAS["flights"]
    )


def list_flights(
    spark: SparkSession, data_dir: str, further_fields: bool = False
) -> DataFrame:
    """List the published enriched flights, sorted by year, month and flight number."""
    if not further_fields:
        return sort_for_listing(read_published_flights(spark, data_dir))
    return _build_listing(
        Records.of(_read_json_snapshot(spark, data_dir, "flights")), "place"
    )


def list_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published airports in file order."""
    return _build_listing(_read_published_records(spark, data_dir, "airports"), "place")


def list_aircrafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published aircraft in file order."""
    return _build_listing(
        _read_published_records(spark, data_dir, "aircrafts"), "place"
    )


def list_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published passengers, with their ages, in file order."""
    return _build_listing(
        _read_published_records(spark, data_dir, "passengers"), "place"
    )


def list_flight_tickets(spark: SparkSession, data_dir: str, flight: str) -> DataFrame:
    """List the published tickets of one flight number in file order."""
    tickets = _read_published_records(spark, data_dir, "tickets")
    matching_tickets = rename_to_feed_columns(
        filter_by_flight_number(_rename_to_stored_columns(tickets, "tickets"), flight),
        "tickets",
    )
    return _build_listing(Records(matching_tickets, tickets.further), "ticket_seq")


def list_flight_passengers(
    spark: SparkSession, data_dir: str, flight: str
) -> DataFrame:
    """List the published passengers of one flight number with their seats, sorted by surname."""
    tickets, passengers = (
        _read_published_records(spark, data_dir, name)
        for name in ("tickets", "passengers")
    )
    seated_passengers = get_seated_passengers(
        _rename_to_stored_columns(tickets, "tickets"),
        _rename_to_stored_columns(passengers, "passengers"),
        flight,
    )
    sort_key = struct(isnull("last_name"), *MANIFEST_ORDER)
    renamed = rename_to_feed_columns(
        seated_passengers.withColumn("passenger_seq", sort_key), "passengers"
    )
    manifest = renamed.withColumnRenamed("seat_number", "seatNumber")
    return _build_listing(Records(manifest, passengers.further), "passenger_seq")


def _read_published_records(spark: SparkSession, data_dir: str, name: str) -> Records:
    """Read a snapshot's full records, with their sort key in the ``place`` column."""
    entries = read_published_entries(open_snapshots(spark, data_dir), name)
    if entries is None:
        return Records.of(_read_json_snapshot(spark, data_dir, name))
    df = feed_records(entries.rows, name, entries.further).rows
    keyed_df = df.select(struct("file_path", "position").alias("place"), "*")
    columns = [
        "place",
        *LISTING_SCHEMAS[name],
        *([OTHER_FIELDS_COLUMN] if entries.further else []),
    ]
    return Records(round_doubles(keyed_df.select(*columns)), entries.further)


def _read_json_snapshot(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    snapshot_df = open_snapshots(spark, data_dir).read_whole(
        name, LISTING_SCHEMAS[name]
    )
    if snapshot_df is None:
        raise FileNotFoundError(f"No {name} snapshot has been published in {data_dir}")
    return materialize(snapshot_df)


def _rename_to_stored_columns(records: Records, name: str) -> DataFrame:
    return records.rows.withColumnsRenamed(
        {**STORED_NAMES[name], "place": f"{name[:-1]}_seq"}
    )


def _build_listing(records: Records, sort_col: str) -> DataFrame:
    return expand_map_to_columns(
        records.rows.orderBy(sort_col).drop(sort_col),
        OTHER_FIELDS_COLUMN,
        records.further,
    )
