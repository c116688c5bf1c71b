"""Checks to run on a delivery before it is published or merged."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_size,
    count,
    count_if,
    explode,
    expr,
    lit,
)

from skyledger.operators.joins import skew_join, with_suffix
from skyledger.operators.picking import latest_per_key
from skyledger.plans.blocks import get_latest_airports
from skyledger.schemas import RECORD_SCHEMAS
from skyledger.sinks.quarantine import quarantine
from skyledger.sinks.tables import replace_table
from skyledger.sources.delivery import open_delivery
from skyledger.sources.entries import IS_LOADED, filter_loaded
from skyledger.sources.feeds import (
    FEEDS,
    KEY_FIELDS,
    read_feed,
    read_feed_with_skipped_files,
    to_stored_records,
)
from skyledger.sources.tables import read_tables
from skyledger.workspace import materialize, resolve_output_dir, run_concurrently

# Coordinates that are at most this many degrees apart count as unchanged.
COORDINATE_TOLERANCE = 1e-9


def audit_feeds(entries_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per feed with its file, record and rejected line counts."""
    return reduce(
        DataFrame.union,
        (_audit_feed(entries, feed) for feed, entries in entries_by_feed.items()),
    )


def _audit_feed(entries: DataFrame, feed: str) -> DataFrame:
    # The airports feed is a single file. In other feeds, each file has exactly one entry whose
    # position is 1 or null.
    file_count_sql = (
        "1L" if feed == "airports" else "count_if(coalesce(position, 1) = 1)"
    )
    return entries.selectExpr(
        f"'{feed}' AS feed",
        f"{file_count_sql} AS file_count",
        "count_if(status = 'ignored') AS ignored_files",
        "count_if(status = 'unreadable') AS unreadable_files",
        f"count_if({IS_LOADED}) AS record_count",
        "count_if(status = 'rejected') AS rejected_lines",
        f"count_if({IS_LOADED} AND {KEY_FIELDS[feed]} IS NULL) AS keyless_records",
    )


def audit_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit all delivered files and lines, and quarantine those that would be dropped."""
    delivery, output_dir = open_delivery(spark, data_dir), resolve_output_dir(
        spark, output_dir
    )

    def load_feed(feed: str) -> DataFrame:
        entries = materialize(read_feed_with_skipped_files(delivery, feed))
        quarantine(entries, feed, output_dir)
        return entries

    return audit_feeds(
        dict(
            zip(
                FEEDS,
                run_concurrently(spark, *(partial(load_feed, feed) for feed in FEEDS)),
            )
        )
    )


def build_xml_report(aircraft_entries: DataFrame) -> DataFrame:
    """Report whether each aircraft file is well-formed and how many rows lack a child element."""
    has_missing_fields = (
        array_size(array_except(lit(list(RECORD_SCHEMAS["aircrafts"])), "fieldNames"))
        > 0
    )
    return (
        aircraft_entries.groupBy("file_path", "wrapped", "reason")
        .agg(
            count("position").alias("row_count"),
            count_if(has_missing_fields).alias("incomplete_rows"),
        )
        .selectExpr(
            "file_path",
            "wrapped",
            "reason IS NULL AS well_formed",
            "if(reason IS NULL, row_count, NULL) AS row_count",
            "if(reason IS NULL, incomplete_rows, NULL) AS incomplete_rows",
            "reason AS error",
        )
    )


def validate_aircraft_xml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every aircraft XML file and write a report that flags malformed or incomplete ones."""
    entries = read_feed_with_skipped_files(open_delivery(spark, data_dir), "aircrafts")
    report = build_xml_report(entries.where("status != 'ignored'"))
    return replace_table(
        report, f"{resolve_output_dir(spark, output_dir)}/aircraft_xml_report"
    )


def compute_field_usage(entries_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Compute record count, file count, first-seen time and coverage per feed and field."""
    records = reduce(
        DataFrame.union,
        (
            filter_loaded(entries).selectExpr(
                f"'{feed}' AS feed", "file_path", "modified_at", "fieldNames"
            )
            for feed, entries in entries_by_feed.items()
        ),
    )
    # A file has very few distinct schemas, so explode field names per schema instead of per record.
    schema_counts = materialize(records.groupBy(*records.columns).count())
    feed_totals = schema_counts.groupBy("feed").agg(expr("sum(count) AS feed_records"))
    return (
        schema_counts.withColumn("field", explode("fieldNames"))
        .groupBy("feed", "field")
        .agg(
            expr("sum(count) AS record_count"),
            expr("count(DISTINCT file_path) AS file_count"),
            expr("min(modified_at) AS first_seen"),
        )
        .transform(skew_join, feed_totals, "feed")
        .withColumn("coverage", expr("record_count / feed_records"))
        .drop("feed_records")
    )


def discover_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing every field in the delivered files with its coverage."""
    delivery = open_delivery(spark, data_dir)
    feeds = ("flights", "aircrafts", "passengers", "tickets")
    return compute_field_usage(
        {feed: read_feed(delivery, feed, other_fields=True) for feed in feeds}
    )


def compare_airports(
    old_airports: DataFrame, new_airports: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return the added, removed and changed airport codes with their flight counts.

    Both versions of the airports must have one row per code.
    """
    change_conditions = {
        "name": "NOT airport_name_old <=> airport_name_new",
        "city": "NOT city_old <=> city_new",
        "country": "NOT country_old <=> country_new",
        "lat": _coordinate_changed_sql("lat_old", "lat_new"),
        "lon": _coordinate_changed_sql("lon_old", "lon_new"),
    }
    changed_fields_sql = ", ".join(
        f"if({condition}, '{field}', NULL)"
        for field, condition in change_conditions.items()
    )
    old_airports, new_airports = (
        with_suffix(
            airports.selectExpr("*", "true AS listed"), suffix, ["airport_iata"]
        )
        for airports, suffix in ((old_airports, "old"), (new_airports, "new"))
    )
    comparison = old_airports.join(new_airports, "airport_iata", "full").selectExpr(
        "airport_iata",
        """CASE WHEN listed_old IS NULL THEN 'added'
                WHEN listed_new IS NULL THEN 'removed'
                ELSE 'changed' END AS change""",
        f"if(listed_old AND listed_new, concat_ws(',', {changed_fields_sql}), NULL) AS changed_fields",
    )
    flight_counts = (
        flights.selectExpr(
            "explode(array_distinct(array(origin_iata, destination_iata))) AS airport_iata"
        )
        .groupBy("airport_iata")
        .agg(expr("count(*) AS flight_count"))
    )
    changes = comparison.where("NOT changed_fields <=> ''")
    return changes.join(flight_counts, "airport_iata", "left").fillna(0, "flight_count")


def _coordinate_changed_sql(old_col: str, new_col: str) -> str:
    return f"NOT ({old_col} <=> {new_col} OR (abs({old_col} - {new_col}) <= {COORDINATE_TOLERANCE}) IS TRUE)"


def airport_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the delivered airports with the stored ones and count the flights affected."""
    airports, flights = read_tables(spark, data_dir, "airports", "flights")
    delivered = to_stored_records(
        read_feed(open_delivery(spark, data_dir), "airports"), "airports"
    )
    new_airports = latest_per_key(
        delivered.where("airport_iata IS NOT NULL"), ["airport_iata"], ["position"]
    )
    return compare_airports(get_latest_airports(airports), new_airports, flights)
