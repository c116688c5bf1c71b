"""Incrementally apply delivery changes to published snapshots, and report the differences."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    expr,
    lit,
    posexplode,
    struct,
    transform,
)

from skyledger.operators.joins import skew_join
from skyledger.plans.blocks import held, join_passengers
from skyledger.plans.listings import read_published_flights
from skyledger.plans.publishing import (
    open_snapshots,
    parse_for_publication,
    publish_entries,
    read_published_entries,
    rebuild_snapshots,
    write_clean_airports,
)
from skyledger.schemas import ENRICHED_FLIGHTS_SCHEMA
from skyledger.sinks.snapshots import SnapshotStore
from skyledger.sinks.tables import replace_table
from skyledger.sources.changes import ChangeSet
from skyledger.sources.delivery import open_delivery
from skyledger.sources.feeds import FEEDS, read_feed, to_stored_records
from skyledger.sources.records import OTHER_FIELDS_COLUMN
from skyledger.workspace import materialize, resolve_output_dir, run_concurrently

_FLIGHT_KEY = ["year", "month", "flightNumber"]
_FLIGHT_DETAILS = [name for name in ENRICHED_FLIGHTS_SCHEMA if name not in _FLIGHT_KEY]


def apply_changes(
    base_snapshots: SnapshotStore,
    changes: ChangeSet,
    output_dir: str,
    as_of: date | None = None,
) -> SnapshotStore:
    """Apply ``changes`` to ``base_snapshots`` and publish to ``output_dir``, which may be in place.

    Only the changed files are parsed. Entries for all other files are reused from the base
    snapshots, so the quarantine also holds exactly the rejects of the current files. The operation
    is idempotent: rerunning it after a success or an interruption gives the same snapshots.
    """

    def merge_feed_changes(feed: str) -> DataFrame:
        entries = read_published_entries(base_snapshots, feed).rows
        if feed == "airports":
            return (
                parse_for_publication(changes, feed)
                if changes.has_airports()
                else entries
            )
        changed = parse_for_publication(
            changes, feed, other_fields=OTHER_FIELDS_COLUMN in entries.columns
        )
        unchanged = changes.untouched(
            entries.select(*changed.columns), feed, reused=True
        )
        return unchanged.union(changed)

    merged_feeds = run_concurrently(
        changes.spark, *(partial(merge_feed_changes, feed) for feed in FEEDS)
    )
    snapshots = publish_entries(
        changes.spark, dict(zip(FEEDS, merged_feeds)), output_dir, as_of
    )
    if changes.has_airports():
        write_clean_airports(changes.lines("airports"), output_dir)
    return snapshots


def apply_delivery_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Incrementally update the published snapshots from added, modified and deleted files.

    If the output directory has no publication yet, the base delivery in ``data_dir`` is published
    first.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    base_snapshots = open_snapshots(spark, output_dir)
    if not all(read_published_entries(base_snapshots, feed) for feed in FEEDS):
        rebuild_snapshots(open_delivery(spark, data_dir), output_dir, as_of)
    return apply_changes(
        base_snapshots, ChangeSet(spark, data_dir), output_dir, as_of
    ).read("flights")


def flight_changes(old_df: DataFrame, new_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a summary of the flights whose published rows differ, and all their new rows.

    Flights are keyed by year, month and number. Duplicate rows count, and comparison is null-safe.
    ``changed_fields`` lists the columns whose sets of values differ. Deleting the listed flights
    from ``old_df`` and inserting the new rows gives ``new_df``.
    """
    combined = old_df.selectExpr(*ENRICHED_FLIGHTS_SCHEMA, "true AS is_old").union(
        new_df.selectExpr(*ENRICHED_FLIGHTS_SCHEMA, "false")
    )
    # Wrap the join key in a struct so that null flight numbers match each other.
    row_counts = materialize(
        combined.groupBy(struct(*_FLIGHT_KEY).alias("flight"), *_FLIGHT_DETAILS).agg(
            expr("count_if(is_old) AS old_rows"),
            expr("count_if(NOT is_old) AS new_rows"),
        )
    )
    changed_keys = row_counts.where("old_rows != new_rows").select("flight").distinct()
    versions = materialize(skew_join(row_counts, changed_keys, "flight", "semi"))

    totals = [F.sum(name).alias(name) for name in ("old_rows", "new_rows")]
    values = array(*(col(name).cast("string") for name in _FLIGHT_DETAILS))
    changed_indices = expr(
        "sort_array(collect_set(if(old_rows = 0 OR new_rows = 0, field, NULL)))"
    )
    changed_fields = transform(
        changed_indices, lambda index: lit(_FLIGHT_DETAILS)[index]
    )
    summary = (
        versions.select("*", posexplode(values).alias("field", "value"))
        .groupBy("flight", "field", "value")
        .agg(*totals)
        .groupBy("flight")
        .agg(
            expr("sum(old_rows) FILTER (WHERE field = 0) AS old_rows"),
            expr("sum(new_rows) FILTER (WHERE field = 0) AS new_rows"),
            array_join(changed_fields, ",").alias("names"),
        )
        .selectExpr(
            "flight.*",
            "if(old_rows = 0, 'added', if(new_rows = 0, 'removed', 'changed')) AS change",
            "old_rows",
            "new_rows",
            "if(change = 'changed', names, NULL) AS changed_fields",
        )
    )
    rows_to_insert = versions.where("new_rows > 0").selectExpr(
        "flight.*", *_FLIGHT_DETAILS, "explode(sequence(1, new_rows))"
    )
    return summary, rows_to_insert.select(*ENRICHED_FLIGHTS_SCHEMA)


def compare_publications(
    spark: SparkSession, data_dir: str, newer_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the flights of any two publications and write the diff from the first to the second.

    ``flight_changes/flights`` lists the flights to delete, and ``flight_changes/rows`` the rows to
    insert. Neither publication is modified.
    """
    diff_dir = f"{resolve_output_dir(spark, output_dir)}/flight_changes"
    summary, rows_to_insert = flight_changes(
        *(read_published_flights(spark, path) for path in (data_dir, newer_dir))
    )
    written_summary, _ = run_concurrently(
        spark,
        partial(replace_table, summary, f"{diff_dir}/flights"),
        partial(replace_table, rows_to_insert, f"{diff_dir}/rows"),
    )
    return written_summary


def compare_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Report the published flights that a delivery's changes add, remove or modify.

    The two publications are kept in ``before/`` and ``after/`` under the output directory.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    as_of = as_of or date.today()
    before_dir = f"{output_dir}/before"
    after_dir = f"{output_dir}/after"
    base_snapshots = rebuild_snapshots(
        open_delivery(spark, data_dir), before_dir, as_of
    )
    apply_changes(base_snapshots, ChangeSet(spark, data_dir), after_dir, as_of)
    return compare_publications(spark, before_dir, after_dir, output_dir)


def diff_seat_assignments(tickets: DataFrame, passengers: DataFrame) -> DataFrame:
    """Return the passengers added to, removed from or reseated on a flight between two deliveries.

    Both inputs contain each record once, flagged with ``in_old`` and ``in_new``, so tickets common
    to both deliveries are shuffled only once.
    """
    ticket_struct = "struct(file_path, position, seat_number)"
    latest_ticket_aggs = [
        expr(f"max(if(in_{side}, {ticket_struct}, NULL)) AS {side}")
        for side in ("old", "new")
    ]
    exists_aggs = [expr(f"any(in_{side}) AS known_{side}") for side in ("old", "new")]
    seats = (
        held(tickets).groupBy("flight_number", "passenger_id").agg(*latest_ticket_aggs)
    )
    return (
        join_passengers(
            seats, passengers.groupBy("passenger_id").agg(*exists_aggs), probe=tickets
        )
        .withColumns(
            {side: expr(f"if(known_{side}, {side}, NULL)") for side in ("old", "new")}
        )
        .where("isnull(old) != isnull(new) OR NOT old.seat_number <=> new.seat_number")
        .selectExpr(
            "flight_number",
            "passenger_id",
            "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'reseated')) AS change",
            "old.seat_number AS old_seat",
            "new.seat_number AS new_seat",
        )
    )


def manifest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the passengers that a delivery's changes add to, remove from or reseat on a flight."""
    delivery = open_delivery(spark, data_dir)
    changes = ChangeSet(spark, data_dir)

    def read_with_version_flags(feed: str, *columns: str) -> DataFrame:
        old_df, new_df = (
            to_stored_records(read_feed(source, feed), feed)
            for source in (delivery, changes)
        )
        old_df = changes.with_withdrawn(old_df, feed).selectExpr(
            *columns, "true", "NOT withdrawn"
        )
        combined = old_df.union(new_df.selectExpr(*columns, "false", "true"))
        return materialize(combined.toDF(*columns, "in_old", "in_new"))

    ticket_cols = [
        "flight_number",
        "passenger_id",
        "seat_number",
        "file_path",
        "position",
    ]
    readers = partial(read_with_version_flags, "tickets", *ticket_cols), partial(
        read_with_version_flags, "passengers", "passenger_id"
    )
    return diff_seat_assignments(*run_concurrently(spark, *readers))
