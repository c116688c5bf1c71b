"""Merge a delivery into the stored tables.

The stored tables are read-only. The first run initializes the tables in the output directory from
them, and later runs with the same directory update those tables incrementally. Merges are
idempotent, so a delivery can safely be reapplied after a successful or interrupted run.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, struct

from skyledger.functions.json_text import unquote_json
from skyledger.operators.joins import skew_join, with_suffix
from skyledger.operators.numbering import number_within
from skyledger.operators.picking import latest_per_key
from skyledger.plans.blocks import current_aircrafts, current_passengers
from skyledger.plans.enrichment import (
    aggregate_age_totals,
    aggregate_ticket_totals,
    with_mean_age,
)
from skyledger.schemas import STORED_SCHEMAS, Schema
from skyledger.sinks.quarantine import quarantine
from skyledger.sinks.tables import BatchTable, KeyedTable, PartitionedTable
from skyledger.sinks.ticket_store import TicketStore
from skyledger.sources.delivery import open_delivery
from skyledger.sources.entries import require_field
from skyledger.sources.feeds import (
    STORED_NAMES,
    parse_once,
    read_feed,
    to_stored_records,
)
from skyledger.sources.tables import read_table, read_tables
from skyledger.sources.tickets import parse_tickets
from skyledger.workspace import materialize, resolve_output_dir, run_concurrently

# Lineage of a merged row; null for stored rows. Also the ordering key: greater values are newer.
_DELIVERED_IN_TYPE = (
    "struct<modified_at: timestamp_ntz, file_path: string, position: bigint>"
)
_MONTH_KEY = ["flight_year", "flight_month"]
_FLIGHT_KEY = [*_MONTH_KEY, "flight_number"]
_FLIGHT_DETAILS = ["origin_iata", "destination_iata", "airline", "aircraft_id"]
_PASSENGER_DETAILS = ["first_name", "last_name", "birth_date"]
_AIRCRAFT_DETAILS = ["aircraft_name", "aircraft_type"]

MERGED_FLIGHTS_SCHEMA: Schema = {
    **STORED_SCHEMAS["flights"],
    "delivered_in": _DELIVERED_IN_TYPE,
    "action": "string",
}
MERGED_PASSENGERS_SCHEMA: Schema = {
    **dict.fromkeys(["passenger_id", *_PASSENGER_DETAILS], "string"),
    "delivered_in": _DELIVERED_IN_TYPE,
    "action": "string",
}
AIRCRAFT_OBSERVATIONS_SCHEMA: Schema = {
    **dict.fromkeys(["aircraft_id", *_AIRCRAFT_DETAILS], "string"),
    "delivered_in": _DELIVERED_IN_TYPE,
}
AIRCRAFT_HISTORY_SCHEMA: Schema = {
    "aircraft_id": "string",
    "version": "bigint",
    **dict.fromkeys(_AIRCRAFT_DETAILS, "string"),
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}
APPLIED_FILES_SCHEMA: Schema = {"file_path": "string", "fingerprint": "bigint"}
TICKET_STATISTICS_SCHEMA: Schema = dict.fromkeys(
    ["flight_number", "ticket_count", "age_sum", "age_count", "added_tickets"], "bigint"
)


def _load_delivered_records(
    spark: SparkSession, data_dir: str, feed: str, required: Sequence[str], folder: str
) -> DataFrame:
    """Load a feed's records with ``delivered_in``, quarantining any missing a required field."""
    entries = parse_once(open_delivery(spark, data_dir), feed)
    for field_name in required:
        entries = require_field(entries, field_name, STORED_NAMES[feed])
    quarantine(entries, feed, folder)
    delivered_in = struct("modified_at", "file_path", "position")
    return to_stored_records(entries, feed).withColumn("delivered_in", delivered_in)


def _with_merge_defaults(df: DataFrame) -> DataFrame:
    null_lineage = lit(None).cast(_DELIVERED_IN_TYPE)
    return df.withColumns({"delivered_in": null_lineage, "action": lit("kept")})


def _select_newer_records(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest incoming record per key if it is new or newer than the existing row.

    The existing row's columns are added as ``*_held``.
    """
    existing = with_suffix(existing, "held", keys).withColumn("is_held", lit(True))
    latest = skew_join(
        latest_per_key(incoming, keys, ["delivered_in"]), existing, keys, "left"
    )
    return latest.where("delivered_in_held IS NULL OR delivered_in > delivered_in_held")


def union_flight_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and delivered flights by column name, filling missing columns with null."""
    entries = read_feed(open_delivery(spark, data_dir), "flights", other_fields=True)
    delivered = to_stored_records(entries, "flights").select(
        lit("delivered").alias("source"),
        *STORED_NAMES["flights"].values(),
        unquote_json(col("otherFields")["gate"]).alias("gate"),
    )
    stored = read_table(spark, data_dir, "flights").selectExpr(
        "'stored' AS source", "*"
    )
    return stored.unionByName(delivered, allowMissingColumns=True)


def merge_flights(table: PartitionedTable, incoming: DataFrame) -> None:
    """Upsert incoming flights, replacing all rows with the same year, month and flight number."""
    # One value per monthly partition. Filtering on literals lets Spark prune all other partitions.
    partition_key = concat_ws("/", *_MONTH_KEY)
    partition_values = [
        value for (value,) in incoming.select(partition_key).distinct().collect()
    ]
    affected = table.read().where(partition_key.isin(partition_values))
    existing = affected.groupBy(*_FLIGHT_KEY).agg(
        F.max("delivered_in").alias("delivered_in")
    )
    changes = _select_newer_records(incoming, existing, _FLIGHT_KEY).selectExpr(
        "*", "modified_at AS loaded_at", "if(is_held, 'replaced', 'inserted') AS action"
    )
    unchanged = skew_join(affected, changes.select(*_FLIGHT_KEY), _FLIGHT_KEY, "anti")
    table.replace_partitions(unchanged.unionByName(changes.select(*table.schema)))


def upsert_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered flights, including late corrections, into the month-partitioned table."""
    folder = f"{resolve_output_dir(spark, output_dir)}/merged_flights"
    table = PartitionedTable(
        spark, f"{folder}/flights", MERGED_FLIGHTS_SCHEMA, _MONTH_KEY
    )
    incoming, _ = run_concurrently(
        spark,
        partial(
            _load_delivered_records,
            spark,
            data_dir,
            "flights",
            ["flightNumber", "year"],
            folder,
        ),
        partial(
            table.open, _with_merge_defaults(read_table(spark, data_dir, "flights"))
        ),
    )
    merge_flights(table, incoming)
    # Empty partition values are read back as null. Year and month are never null, so restore them.
    return (
        table.read()
        .fillna("", _MONTH_KEY)
        .select(*_FLIGHT_KEY, *_FLIGHT_DETAILS, "action")
    )


def merge_passengers(table: KeyedTable, incoming: DataFrame) -> None:
    """Upsert the latest incoming record for each passenger ID, including null values."""
    is_unchanged = " AND ".join(
        f"{column} <=> {column}_held" for column in _PASSENGER_DETAILS
    )
    changes = _select_newer_records(incoming, table.read(), table.keys).selectExpr(
        "*",
        f"""CASE WHEN is_held IS NULL THEN 'inserted'
                 WHEN {is_unchanged} THEN 'unchanged'
                 ELSE 'updated' END AS action""",
    )
    table.upsert(changes.select(*MERGED_PASSENGERS_SCHEMA), table.next_batch_id())


def upsert_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered passenger files into a table with one current record per ID."""
    folder = f"{resolve_output_dir(spark, output_dir)}/merged_passengers"
    table = KeyedTable(
        spark, f"{folder}/passengers", MERGED_PASSENGERS_SCHEMA, ["passenger_id"]
    )
    stored = _with_merge_defaults(
        current_passengers(read_table(spark, data_dir, "passengers"))
    )
    incoming, _ = run_concurrently(
        spark,
        partial(
            _load_delivered_records,
            spark,
            data_dir,
            "passengers",
            ["passengerID"],
            folder,
        ),
        partial(table.open, stored),
    )
    merge_passengers(table, incoming)
    return table.read().drop("delivered_in")


def build_aircraft_versions(observations: DataFrame) -> DataFrame:
    """Collapse each aircraft's consecutive observations of one name and type into a version.

    Stored observations are ordered before delivered ones.
    """
    timeline = number_within(
        observations.selectExpr("*", "delivered_in IS NOT NULL AS is_delivered"),
        ["aircraft_id"],
        ["is_delivered", "delivered_in"],
        previous=_AIRCRAFT_DETAILS,
    )
    is_unchanged = " AND ".join(
        f"{column} <=> previous_{column}" for column in _AIRCRAFT_DETAILS
    )
    version_starts = timeline.where(f"position = 1 OR NOT ({is_unchanged})").selectExpr(
        "aircraft_id",
        *_AIRCRAFT_DETAILS,
        "delivered_in.modified_at AS valid_from",
        "position AS seen",
    )
    versions = number_within(version_starts, ["aircraft_id"], ["seen"])
    next_versions = versions.selectExpr(
        "aircraft_id",
        "position - 1 AS position",
        "valid_from AS valid_to",
        "true AS superseded",
    )
    return versions.join(next_versions, ["aircraft_id", "position"], "left").selectExpr(
        "aircraft_id",
        "position AS version",
        *_AIRCRAFT_DETAILS,
        "valid_from",
        "valid_to",
        "superseded IS NULL AS is_current",
    )


def merge_aircrafts(
    history: KeyedTable, observations: BatchTable, incoming: DataFrame
) -> None:
    """Append new records to the observation log and upsert the affected aircraft's versions.

    Versions are rebuilt from all of an aircraft's observations, so late-arriving files are ordered
    correctly.
    """
    batch_id = history.next_batch_id()
    processed = observations.read(before=batch_id).select("delivered_in")
    observations.append(
        skew_join(incoming, processed, "delivered_in", "anti"), batch_id
    )
    affected_ids = (
        observations.read_batches([batch_id]).select("aircraft_id").distinct()
    )
    affected_observations = skew_join(
        observations.read(), affected_ids, "aircraft_id", "semi"
    )
    history.upsert(build_aircraft_versions(affected_observations), batch_id)


def merge_aircraft_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered aircraft files into an SCD Type 2 history of aircraft names and types."""
    folder = f"{resolve_output_dir(spark, output_dir)}/merged_aircrafts"
    history = KeyedTable(
        spark, f"{folder}/history", AIRCRAFT_HISTORY_SCHEMA, ["aircraft_id", "version"]
    )
    observations = BatchTable(
        spark, f"{folder}/observations", AIRCRAFT_OBSERVATIONS_SCHEMA
    )
    if not observations.batch_ids():
        stored = current_aircrafts(read_table(spark, data_dir, "aircrafts"))
        observations.append(_with_merge_defaults(stored), 0)
    initial_versions = observations.read(before=1).selectExpr(
        "*",
        "1L AS version",
        "delivered_in.modified_at AS valid_from",
        "CAST(NULL AS timestamp_ntz) AS valid_to",
        "true AS is_current",
    )
    incoming, _ = run_concurrently(
        spark,
        partial(
            _load_delivered_records,
            spark,
            data_dir,
            "aircrafts",
            ["aircraftID"],
            folder,
        ),
        partial(history.open, initial_versions),
    )
    merge_aircrafts(history, observations, incoming)
    return history.read()


def append_tickets(
    store: TicketStore,
    applied_files: BatchTable,
    statistics: KeyedTable,
    lines: DataFrame,
    age_totals: DataFrame,
) -> None:
    """Load the ticket files not yet in ``applied_files`` and add them to the statistics.

    A file is identified by its path and a fingerprint of its lines, so a reused path with
    different content counts as a new file. The statistics are written last and commit the batch:
    after an interrupted run, the same batch ID is rewritten in all tables.
    """
    batch_id = statistics.next_batch_id()
    line_hash = "if(line_text = '', 0, xxhash64(line_no, line_text))"
    files = lines.groupBy("file_path").agg(expr(f"bit_xor({line_hash}) AS fingerprint"))
    applied_files.append(
        files.join(
            applied_files.read(before=batch_id), list(APPLIED_FILES_SCHEMA), "anti"
        ),
        batch_id,
    )
    new_lines = skew_join(
        lines, applied_files.read_batches([batch_id]), "file_path", "semi"
    )
    store.append(materialize(parse_tickets(new_lines).drop("fieldNames")), batch_id)
    new_tickets = store.tickets.read_batches([batch_id]).withColumnsRenamed(
        STORED_NAMES["tickets"]
    )
    statistics.accumulate(
        aggregate_ticket_totals(new_tickets, age_totals, "count(*) AS added_tickets"),
        batch_id,
    )


def append_tickets_update_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Append delivered ticket files and update the statistics of the affected flight numbers.

    Each ticket contributes its passenger's age as of the run that applied it.
    """
    folder = f"{resolve_output_dir(spark, output_dir)}/appended_tickets"
    tickets, passengers = read_tables(spark, data_dir, "tickets", "passengers")
    age_totals = materialize(aggregate_age_totals(passengers, as_of))
    statistics = KeyedTable(
        spark, f"{folder}/statistics", TICKET_STATISTICS_SCHEMA, ["flight_number"]
    )
    statistics.open(aggregate_ticket_totals(tickets, age_totals, "0L AS added_tickets"))
    lines = open_delivery(spark, data_dir).lines("tickets")
    applied_files = BatchTable(spark, f"{folder}/applied_files", APPLIED_FILES_SCHEMA)
    append_tickets(
        TicketStore(spark, folder), applied_files, statistics, lines, age_totals
    )
    return with_mean_age(statistics.read()).select(
        "flight_number", "ticket_count", "added_tickets", "age"
    )
