"""Additional exports beyond the regular snapshots: stored tables and records with all fields."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, lit, map_filter

from skyledger.functions.json_text import json_type, unquote_json
from skyledger.operators.numbering import number_rows, sort_rows
from skyledger.operators.profile import profile
from skyledger.operators.widening import union_by_name, expand_map_to_columns
from skyledger.plans.publishing import (
    enrich_delivery,
    feed_records,
    load_feeds,
    open_snapshots,
    with_published_age,
)
from skyledger.schemas import LISTING_SCHEMAS, RECORD_SCHEMAS, SNAPSHOT_SCHEMAS
from skyledger.sinks.snapshots import SnapshotStore, write_json_arrays
from skyledger.sinks.tables import replace_table
from skyledger.sources.changes import open_latest_delivery
from skyledger.sources.delivery import open_delivery
from skyledger.sources.feeds import DETAIL_FEEDS, FEEDS, rename_to_feed_columns
from skyledger.sources.records import OTHER_FIELDS_COLUMN, Records
from skyledger.sources.tables import read_table
from skyledger.workspace import materialize, resolve_output_dir, run_concurrently

# The record id field of each feed that is published with its extra (non-schema) fields.
RECORD_ID_FIELDS = {
    "flights": "flightNumber",
    "passengers": "passengerID",
    "tickets": "passengerID",
}

# issuedAt is a timestamp in stored tickets but a string in delivered ones.
EXPORT_SCHEMAS = {
    **RECORD_SCHEMAS,
    "tickets": {**RECORD_SCHEMAS["tickets"], "issuedAt": "timestamp_ntz"},
}


def describe_snapshots(snapshots: SnapshotStore) -> DataFrame:
    """Profile each snapshot's fields. A missing snapshot yields one row with ``present`` false."""
    reports = []
    for name, schema in EXPORT_SCHEMAS.items():
        records = snapshots.read(name, schema)
        if records is None:
            null_exprs = ["bigint(NULL)"] * 3
            report = snapshots.spark.range(1).selectExpr(
                f"'{name}'", "string(NULL)", "false", *null_exprs
            )
        else:
            report = profile({name: records}).selectExpr(
                "table_name",
                "column_name",
                "true",
                "row_count",
                "null_count",
                "distinct_count",
            )
        reports.append(report)
    return reduce(DataFrame.union, reports).toDF(
        "snapshot", "field", "present", "record_count", "null_count", "distinct_count"
    )


def export_json_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored tables as JSON, read them back, and profile each snapshot.

    Flights are published only in enriched form, by the refresh, so they are reported as absent.
    """
    snapshots = SnapshotStore(spark, f"{resolve_output_dir(spark, output_dir)}/export")
    snapshots.publish(
        {
            name: rename_to_feed_columns(
                read_table(spark, data_dir, name), name
            ).select(*EXPORT_SCHEMAS[name])
            for name in DETAIL_FEEDS
        }
    )
    return describe_snapshots(snapshots)


def whole_records(
    entries: DataFrame, feed: str, as_of: date | None = None
) -> DataFrame:
    """Return a feed's records with one typed column per field, including extra fields."""
    records = feed_records(with_published_age(entries, feed, as_of), feed)
    derived_cols = {"flights": ["year", "month"], "passengers": ["age"]}.get(feed, [])
    base_df = records.rows.select(
        lit(feed).alias("feed"),
        "file_path",
        "position",
        *RECORD_SCHEMAS[feed],
        *derived_cols,
        OTHER_FIELDS_COLUMN,
    )
    return expand_map_to_columns(base_df, OTHER_FIELDS_COLUMN, records.further)


def publish_whole_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish flights, passengers and tickets with every field found in their source files.

    Each feed is written to the Parquet table ``whole_records/<feed>``, preserving the inferred
    types. Nested or mixed-type fields are stored as JSON strings. Returns the union of the three
    tables by column name, with nulls for fields that a feed lacks.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    delivery = open_delivery(spark, data_dir)

    def publish_feed(feed: str) -> DataFrame:
        entries = load_feeds(delivery, [feed], output_dir, other_fields=True)[feed]
        records = whole_records(entries, feed, as_of)
        return replace_table(records, f"{output_dir}/whole_records/{feed}")

    return union_by_name(
        run_concurrently(
            spark, *(partial(publish_feed, feed) for feed in RECORD_ID_FIELDS)
        )
    )


def build_flat_records(
    entries_by_feed: Mapping[str, DataFrame], feed: str, as_of: date
) -> Records:
    """Return a feed's full records in published order, without dedicated ordering columns."""
    records = feed_records(with_published_age(entries_by_feed[feed], feed, as_of), feed)
    df = records.rows
    sort_cols = ["file_path", "position"]
    if feed == "flights":
        df = enrich_delivery(entries_by_feed, as_of, [*sort_cols, OTHER_FIELDS_COLUMN])
        sort_cols = ["year", "month", "flightNumber", *sort_cols]
    extra_fields = {
        name: dtype
        for name, dtype in records.further.items()
        if name not in SNAPSHOT_SCHEMAS[feed]
    }
    return Records(
        sort_rows(df, sort_cols).select(*LISTING_SCHEMAS[feed], OTHER_FIELDS_COLUMN),
        extra_fields,
    )


def further_values(snapshots: SnapshotStore, name: str) -> DataFrame:
    """Read a snapshot and explode its non-null extra fields into one row each.

    A record without any is kept as a single row with a null field and value.
    """
    snapshot_df = snapshots.read_whole(name, LISTING_SCHEMAS[name])
    non_null_fields = map_filter(
        OTHER_FIELDS_COLUMN, lambda _, value: value.isNotNull()
    ).alias("given")
    records = materialize(
        snapshot_df.select(
            "place", col(RECORD_ID_FIELDS[name]).alias("record_id"), non_null_fields
        )
    )
    return (
        number_rows(records, ["place"])
        .select("position", "record_id", explode_outer("given").alias("field", "value"))
        .select(
            lit(name).alias("snapshot"),
            "position",
            "record_id",
            "field",
            json_type(col("value")).alias("json_type"),
            unquote_json(col("value")).alias("value"),
        )
    )


def exchange_flat_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish flights, passengers and tickets as flat JSON arrays for external tools.

    Any changes stored alongside the delivery are applied first. The arrays are written to
    ``flat/`` under the output directory, which the listing jobs can read. Returns the extra field
    values read back from the published snapshots.
    """
    flat_dir, as_of = (
        f"{resolve_output_dir(spark, output_dir)}/flat",
        as_of or date.today(),
    )
    entries_by_feed = load_feeds(
        open_latest_delivery(spark, data_dir), FEEDS, flat_dir, other_fields=True
    )
    snapshots = open_snapshots(spark, flat_dir)

    def write_feed(feed: str, path: str) -> None:
        write_json_arrays(build_flat_records(entries_by_feed, feed, as_of), path)

    snapshots.publish_with(
        {feed: partial(write_feed, feed) for feed in RECORD_ID_FIELDS}
    )
    read_tasks = (partial(further_values, snapshots, name) for name in RECORD_ID_FIELDS)
    return reduce(DataFrame.union, run_concurrently(spark, *read_tasks))
