"""Publish snapshots from a delivery of raw files, one feed at a time or all at once.

Under the output directory, ``snapshots/`` holds the published data, ``quarantine/<feed>`` the input
that failed to load, and ``clean_airports/`` the repaired CSV. Each JSON snapshot is committed along
with a Parquet copy of the feed's entries, which backs lookups and incremental updates.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from skyledger.functions.csv import join_csv
from skyledger.operators.joins import estimated_bytes
from skyledger.plans.blocks import with_age
from skyledger.plans.enrichment import (
    aggregate_age_totals,
    enrich_flights,
    sort_for_listing,
    aggregate_ticket_totals,
)
from skyledger.schemas import RECORD_SCHEMAS, SNAPSHOT_SCHEMAS
from skyledger.sinks.quarantine import quarantine
from skyledger.sinks.snapshots import SnapshotStore, Writer, write_json, write_parquet
from skyledger.sinks.tables import replace_table
from skyledger.sources.airports import repair_airport_lines
from skyledger.sources.delivery import Delivery, open_delivery
from skyledger.sources.entries import IS_LOADED, IS_FAILED, filter_loaded
from skyledger.sources.feeds import FEEDS, parse_feeds, read_feed, to_stored_records
from skyledger.sources.records import OTHER_FIELDS_COLUMN, Records
from skyledger.workspace import materialize, resolve_output_dir, run_concurrently

COMPRESSION_SETTING = "spark.skyledger.snapshots.compression"
# JSON repeats every field name in every record, which makes it ten times the size of the entries.
_PLAIN_ENTRY_BYTES = 16 << 20


class MalformedAircraftFilesError(ValueError):
    """Raised in strict mode when aircraft files aren't well-formed XML. Nothing is published."""


def open_snapshots(spark: SparkSession, output_dir: str) -> SnapshotStore:
    """Open the snapshot store that this module's jobs publish to under ``output_dir``."""
    return SnapshotStore(spark, f"{output_dir}/snapshots")


def load_feeds(
    delivery: Delivery,
    feeds: Sequence[str],
    output_dir: str,
    other_fields: bool = False,
) -> dict[str, DataFrame]:
    """Parse the feeds, quarantine input that fails to load, and return the entries by feed."""
    entries = parse_feeds(delivery, feeds, other_fields)
    run_concurrently(delivery.spark, *_build_quarantine_actions(entries, output_dir))
    return entries


def _build_quarantine_actions(
    entries: Mapping[str, DataFrame], output_dir: str
) -> list[Callable[[], None]]:
    return [partial(quarantine, df, feed, output_dir) for feed, df in entries.items()]


def _require_well_formed(aircraft_entries: DataFrame) -> None:
    failed_count, example_path = (
        aircraft_entries.where(IS_FAILED).agg(count("*"), F.min("file_path")).first()
    )
    if failed_count:
        raise MalformedAircraftFilesError(
            f"{failed_count} malformed aircraft file(s), such as {example_path}"
        )


def parse_for_publication(
    delivery: Delivery, feed: str, other_fields: bool = False
) -> DataFrame:
    """Parse a feed and materialize its loaded and failed entries for publishing."""
    entries = read_feed(delivery, feed, other_fields).where(
        f"{IS_LOADED} OR {IS_FAILED}"
    )
    excluded_columns = [OTHER_FIELDS_COLUMN] if feed == "aircrafts" else []
    return materialize(
        entries.drop("modified_at", "fieldNames", "wrapped", *excluded_columns)
    )


def read_published_entries(snapshots: SnapshotStore, feed: str) -> Records | None:
    """Read the entries of a feed's live snapshot, or return None if not published by this module."""
    return snapshots.read_parquet(f"entries/{feed}")


def feed_records(
    entries: DataFrame, feed: str, further: Mapping[str, str] | None = None
) -> Records:
    """Return a feed's loaded records, inferring extra field types unless given in ``further``."""
    return (Records.of_csv if feed == "tickets" else Records.of)(
        filter_loaded(entries), further
    )


def with_published_age(entries: DataFrame, feed: str, as_of: date | None) -> DataFrame:
    """Add ``age`` on the ``as_of`` date to passenger entries; return other feeds unchanged."""
    if feed != "passengers":
        return entries
    entries_with_age = with_age(
        entries.withColumn("birth_date", col("birthDate")), as_of
    )
    return entries_with_age.drop("birth_date", "born")


def enrich_delivery(
    entries: Mapping[str, DataFrame],
    as_of: date | None = None,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Build enriched flights from all five feeds, keeping the flights' ``passthrough_columns``."""
    flights, airports, aircrafts, passengers, tickets = (
        to_stored_records(entries[feed], feed) for feed in FEEDS
    )
    ticket_totals = aggregate_ticket_totals(
        tickets, aggregate_age_totals(passengers, as_of)
    )
    return enrich_flights(
        flights, airports, aircrafts, ticket_totals, passthrough_columns
    )


def _choose_compression(spark: SparkSession, entries: Mapping[str, DataFrame]) -> str:
    """Return the codec from the session config, defaulting to gzip unless the entries are small."""
    is_small = sum(map(estimated_bytes, entries.values())) <= _PLAIN_ENTRY_BYTES
    return spark.conf.get(COMPRESSION_SETTING, "none" if is_small else "gzip")


def _build_writers(
    entries: Mapping[str, DataFrame], feed: str, as_of: date, compression: str
) -> dict[str, Writer]:
    """Build the writers for a feed's JSON snapshot and its Parquet entries."""
    feed_entries = with_published_age(entries[feed], feed, as_of)
    records = feed_records(feed_entries, feed)
    extra_columns = [OTHER_FIELDS_COLUMN] if records.further else []
    if feed == "flights":
        snapshot_df = sort_for_listing(enrich_delivery(entries, as_of, extra_columns))
    else:
        position_column = (
            "line_no" if "line_no" in SNAPSHOT_SCHEMAS[feed] else "record_no"
        )
        snapshot_df = records.rows.withColumnRenamed(
            "position", position_column
        ).select(*SNAPSHOT_SCHEMAS[feed], *extra_columns)
    if feed == "tickets":
        # Sort so that lookups by flight number can skip unrelated files and row groups.
        feed_entries = feed_entries.orderBy("flightNumber", "position")
    return {
        feed: partial(
            write_json, Records(snapshot_df, records.further), compression=compression
        ),
        f"entries/{feed}": partial(
            write_parquet, Records(feed_entries, records.further)
        ),
    }


def publish_entries(
    spark: SparkSession,
    entries: Mapping[str, DataFrame],
    output_dir: str,
    as_of: date | None = None,
    strict: bool = False,
) -> SnapshotStore:
    """Atomically replace the snapshots of the given feeds and quarantine their failed entries.

    Publishing flights requires all five feeds. With ``strict``, malformed XML raises
    :class:`MalformedAircraftFilesError` and the previous snapshots stay live.
    """
    # Resolve the date once so passenger and flight ages agree even if the run crosses midnight.
    as_of = as_of or date.today()
    snapshots = open_snapshots(spark, output_dir)
    compression = _choose_compression(spark, entries)

    def publish() -> None:
        if strict and "aircrafts" in entries:
            _require_well_formed(entries["aircrafts"])
        build_actions = (
            partial(_build_writers, entries, feed, as_of, compression)
            for feed in entries
        )
        feed_writers = run_concurrently(spark, *build_actions)
        snapshots.publish_with(
            {
                name: writer
                for writers in feed_writers
                for name, writer in writers.items()
            }
        )

    run_concurrently(spark, publish, *_build_quarantine_actions(entries, output_dir))
    return snapshots


def write_clean_airports(
    lines: DataFrame, output_dir: str, split_field: str = "city"
) -> DataFrame:
    """Write the repaired CSV in line order, skipping malformed lines; return every line's result."""
    repaired = repair_airport_lines(lines, split_field)
    repair_results = repaired.withColumn("clean_line", join_csv(col("fields")))
    clean_lines = repair_results.where("status != 'malformed'").orderBy(
        "file_path", "line_no"
    )
    clean_lines.select("clean_line").write.mode("overwrite").text(
        f"{output_dir}/clean_airports"
    )
    return repair_results


def rebuild_snapshots(
    delivery: Delivery,
    output_dir: str,
    as_of: date | None = None,
    strict: bool = False,
    further_fields: bool = False,
) -> SnapshotStore:
    """Rebuild all five snapshots from the delivery and publish them atomically.

    This full refresh reads all input once, picking up edits, deletions and changes in age. With
    ``further_fields``, the enriched flights also include unknown fields from the flight files.
    """
    spark = delivery.spark
    parse_actions = (
        partial(parse_for_publication, delivery, feed, further_fields) for feed in FEEDS
    )
    repair_action = partial(
        write_clean_airports, delivery.lines("airports"), output_dir
    )
    *parsed_feeds, _ = run_concurrently(spark, *parse_actions, repair_action)
    return publish_entries(
        spark, dict(zip(FEEDS, parsed_feeds)), output_dir, as_of, strict
    )


def publish_feed(
    delivery: Delivery,
    feed: str,
    output_dir: str,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Replace one feed's snapshot and read its known fields back from the new snapshot."""
    entries = {feed: parse_for_publication(delivery, feed)}
    return publish_entries(delivery.spark, entries, output_dir, as_of, strict).read(
        feed
    )


def refresh_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    strict: bool = False,
    further_fields: bool = False,
) -> DataFrame:
    """Read and repair all five feeds, enrich the flights and replace the published snapshots."""
    delivery = open_delivery(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    return rebuild_snapshots(delivery, output_dir, as_of, strict, further_fields).read(
        "flights"
    )


def publish_airports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair and load the airports CSV, then publish and return the snapshot."""
    delivery = open_delivery(spark, data_dir)
    return publish_feed(delivery, "airports", resolve_output_dir(spark, output_dir))


def publish_aircrafts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the aircraft XML files, then publish and return the snapshot."""
    delivery = open_delivery(spark, data_dir)
    return publish_feed(
        delivery, "aircrafts", resolve_output_dir(spark, output_dir), strict=strict
    )


def publish_passengers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load the passenger YAML files and add ages, then publish and return the snapshot."""
    delivery = open_delivery(spark, data_dir)
    return publish_feed(
        delivery, "passengers", resolve_output_dir(spark, output_dir), as_of
    )


def publish_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ticket CSV files with differing headers, then publish and return one typed snapshot."""
    delivery = open_delivery(spark, data_dir)
    return publish_feed(delivery, "tickets", resolve_output_dir(spark, output_dir))


def load_flight_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the monthly JSON flight files into one table partitioned by year and month."""
    output_dir = resolve_output_dir(spark, output_dir)
    entries = load_feeds(open_delivery(spark, data_dir), ["flights"], output_dir)[
        "flights"
    ]
    flights = filter_loaded(entries).selectExpr(
        "file_path",
        "position AS record_no",
        *RECORD_SCHEMAS["flights"],
        "year",
        "month",
    )
    return replace_table(flights, f"{output_dir}/delivered_flights", ["year", "month"])


def repair_airports_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_field: str = "city",
) -> DataFrame:
    """Rewrite the ragged airports CSV as a clean file and report each line's repair status."""
    output_dir = resolve_output_dir(spark, output_dir)
    lines = open_delivery(spark, data_dir).lines("airports")
    repair_results = write_clean_airports(lines, output_dir, split_field)
    quarantine(
        repair_results.replace("malformed", "rejected", "status"),
        "airports",
        output_dir,
    )
    return repair_results.select("line_no", "field_count", "status", "clean_line")
