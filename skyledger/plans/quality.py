"""Data quality reports on the stored tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    expr,
    lag,
    lead,
    lit,
    when,
)

from skyledger.operators.joins import skew_join
from skyledger.operators.profile import profile
from skyledger.plans.blocks import (
    current_seats,
    filter_valid_months,
    cast_flight_number_to_string,
    drop_null_flight_numbers,
    with_ticket_count,
)
from skyledger.sinks.tables import replace_table
from skyledger.sources.feeds import FEEDS
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import materialize, resolve_output_dir, run_concurrently

_ROUTE_ENDPOINTS_SQL = "explode(array(origin_iata, destination_iata))"
_NORMALIZED_KEY_SQL = "upper(trim(LEADING '0' FROM trim(key_value))) AS plain_key"


def _count_by_key(df: DataFrame, key_expr: str) -> DataFrame:
    """Count rows per value of the SQL expression ``key_expr``, cast to string, including null."""
    counts = df.selectExpr(f"{key_expr} AS key_value").groupBy("key_value").count()
    return counts.selectExpr("string(key_value) AS key_value", "count AS row_count")


def find_unmatched_keys(
    flights: DataFrame,
    airports: DataFrame,
    aircrafts: DataFrame,
    passengers: DataFrame,
    tickets: DataFrame,
) -> DataFrame:
    """Return the unmatched join key values and their row counts for each relation."""
    airport_keys = _count_by_key(airports, "airport_iata")
    flight_keys = _count_by_key(flights, "flight_number")
    ticket_keys = _count_by_key(tickets, "flight_number")
    relations = {
        "flight_origin": (_count_by_key(flights, "origin_iata"), airport_keys),
        "flight_destination": (
            _count_by_key(flights, "destination_iata"),
            airport_keys,
        ),
        "flight_aircraft": (
            _count_by_key(flights, "aircraft_id"),
            _count_by_key(aircrafts, "aircraft_id"),
        ),
        "flight_tickets": (flight_keys, ticket_keys),
        "ticket_flight": (ticket_keys, flight_keys),
        "ticket_passenger": (
            _count_by_key(tickets, "passenger_id"),
            _count_by_key(passengers, "passenger_id"),
        ),
    }
    # Avoid an anti join: Spark would push it below the aggregation and shuffle every ticket.
    unmatched = (
        foreign_keys.join(
            reference_keys.withColumnRenamed("row_count", "matches"),
            "key_value",
            "left",
        )
        .where("matches IS NULL")
        .selectExpr(f"'{relation}' AS relation", "key_value", "row_count")
        for relation, (foreign_keys, reference_keys) in relations.items()
    )
    return reduce(DataFrame.union, unmatched)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the join keys that enrichment can't resolve, and how many rows each one affects."""
    return find_unmatched_keys(*read_tables(spark, data_dir, *FEEDS))


def match_normalized_keys(
    foreign_keys: DataFrame, reference_keys: DataFrame
) -> DataFrame:
    """Find keys that differ from exactly one reference key only in case, padding or leading zeros."""
    unambiguous_keys = (
        reference_keys.groupBy(expr(_NORMALIZED_KEY_SQL))
        .agg(expr("min(key_value) AS suggested_value"), expr("count(*) AS spellings"))
        .where("spellings = 1")
    )
    matches = foreign_keys.selectExpr("*", _NORMALIZED_KEY_SQL).join(
        unambiguous_keys, "plain_key"
    )
    return matches.where("key_value != suggested_value")


def build_key_repair_suggestions(
    flights: DataFrame, airports: DataFrame, aircrafts: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return misspelled keys in flights by key kind, with suggested values and row counts."""
    airline_counts = _count_by_key(flights, "airline")
    # There is no airline dimension table, so treat the most frequent spelling as canonical.
    canonical_airlines = airline_counts.groupBy(expr(_NORMALIZED_KEY_SQL)).agg(
        expr("min_by(key_value, struct(-row_count, key_value)) AS key_value")
    )
    keys_by_kind = {
        "airport": (
            _count_by_key(flights, _ROUTE_ENDPOINTS_SQL),
            _count_by_key(airports, "airport_iata"),
        ),
        "aircraft": (
            _count_by_key(flights, "aircraft_id"),
            _count_by_key(aircrafts, "aircraft_id"),
        ),
        "flight_number": (
            _count_by_key(flights, "flight_number"),
            _count_by_key(tickets, "flight_number"),
        ),
        "airline": (airline_counts, canonical_airlines.select("key_value")),
    }
    columns = ["key_value", "suggested_value", "row_count"]
    suggestions = (
        match_normalized_keys(foreign_keys, reference_keys).selectExpr(
            f"'{kind}' AS key_kind", *columns
        )
        for kind, (foreign_keys, reference_keys) in keys_by_kind.items()
    )
    return reduce(DataFrame.union, suggestions)


def suggest_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for flight keys with mismatched case, padding or leading zeros."""
    return build_key_repair_suggestions(
        *read_tables(spark, data_dir, "flights", "airports", "aircrafts", "tickets")
    )


def summarize_duplicate_keys(
    dimension: DataFrame, key: str, reference_counts: DataFrame
) -> DataFrame:
    """Return the duplicate values of ``key`` and the number of extra join matches each causes."""
    data_columns = [
        column for column in dimension.columns if not column.endswith("_seq")
    ]
    return (
        dimension.where(f"{key} IS NOT NULL")
        .groupBy(*data_columns)
        .count()
        .groupBy(expr(f"{key} AS key_value"))
        .agg(expr("sum(count) AS record_count"), expr("count(*) AS variant_count"))
        .where("record_count > 1")
        .join(reference_counts, "key_value", "left")
        .selectExpr(
            "key_value",
            "record_count",
            "variant_count",
            "coalesce(row_count, 0) AS reference_count",
            "reference_count * (record_count - 1) AS extra_matches",
        )
    )


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate airport, aircraft and passenger keys, which cause silent join fan-out."""
    flights, airports, aircrafts, passengers, tickets = read_tables(
        spark, data_dir, *FEEDS
    )
    reports = {
        "airports": summarize_duplicate_keys(
            airports, "airport_iata", _count_by_key(flights, _ROUTE_ENDPOINTS_SQL)
        ),
        "aircrafts": summarize_duplicate_keys(
            aircrafts, "aircraft_id", _count_by_key(flights, "aircraft_id")
        ),
        "passengers": summarize_duplicate_keys(
            passengers, "passenger_id", _count_by_key(tickets, "passenger_id")
        ),
    }
    labelled_reports = (
        df.selectExpr(f"'{name}' AS dimension", "*") for name, df in reports.items()
    )
    return reduce(DataFrame.union, labelled_reports)


def find_reused_flight_numbers(flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return flight numbers used by multiple rows, with the ``overcount`` from pooling tickets."""
    # Most flight numbers occur once, so filter them out before the more expensive distinct counts.
    reused_numbers = flights.groupBy("flight_number").count().where("count > 1")
    reuse_stats = (
        skew_join(flights, reused_numbers, "flight_number", "semi")
        .withColumn("month", concat_ws("-", "flight_year", "flight_month"))
        .groupBy("flight_number")
        .agg(
            expr("count(*) AS flight_count"),
            expr("count(DISTINCT month) AS month_count"),
            expr("min(month) AS first_month"),
            expr("max(month) AS last_month"),
            expr("count(DISTINCT airline) AS airline_count"),
        )
    )
    overcount = expr("ticket_count * (flight_count - 1)")
    return with_ticket_count(reuse_stats, tickets).withColumn("overcount", overcount)


def reused_flight_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reused flight numbers and how much they inflate the published ticket totals."""
    return find_reused_flight_numbers(
        *read_tables(spark, data_dir, "flights", "tickets")
    )


def attribute_tickets_to_flights(flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the published (pooled) and attributed ticket counts per flight number and month.

    A ticket is attributed to the first flight with its number in or after the month of issue.
    Tickets with no issue date, or issued after the last flight, are attributed to the last flight,
    so the attributed counts sum to the pooled count. Sales and flights are unioned into one monthly
    timeline per flight number, which avoids a range join between tickets and flights.
    """
    flight_key = ["flight_year", "flight_month", "flight_number"]
    issue_month = expr("year(issued_at) * 12L + month(issued_at) - 1 AS month_index")
    monthly_sales = cast_flight_number_to_string(
        drop_null_flight_numbers(tickets).groupBy("flight_number", issue_month).count()
    )
    flight_months = filter_valid_months(
        drop_null_flight_numbers(flights).select(*flight_key).distinct()
    )
    total_window = Window.partitionBy("flight_number")
    running_window = total_window.orderBy(asc_nulls_last("month_index"))
    is_last = lead("month_index").over(running_window).isNull()
    return (
        flight_months.withColumn("count", lit(0))
        .unionByName(monthly_sales, allowMissingColumns=True)
        .withColumn("pooled_count", F.sum("count").over(total_window))
        .withColumn("sold", F.sum("count").over(running_window))
        .where("flight_year IS NOT NULL")
        .withColumn("sold", when(is_last, col("pooled_count")).otherwise(col("sold")))
        .withColumn(
            "own_count", col("sold") - lag("sold", default=0).over(running_window)
        )
        .select(*flight_key, "pooled_count", "own_count")
    )


def unpooled_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the tickets of reused flight numbers to individual flights by issue month."""
    return attribute_tickets_to_flights(
        *read_tables(spark, data_dir, "flights", "tickets")
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five stored tables to spot missing, empty and long values."""
    return profile({name: read_table(spark, data_dir, name) for name in FEEDS})


def check_flights(
    flights: DataFrame, airports: DataFrame, aircrafts: DataFrame
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed checks that is empty for valid flights."""
    flight_key = ["flight_year", "flight_month", "flight_number"]
    lookups = {
        "origin_known": airports.selectExpr("airport_iata AS origin_iata"),
        "destination_known": airports.selectExpr("airport_iata AS destination_iata"),
        "aircraft_known": aircrafts.select("aircraft_id"),
        "key_repeats": flights.groupBy(*flight_key)
        .count()
        .where("count > 1")
        .select(*flight_key),
    }
    flagged = flights
    for flag, lookup in lookups.items():
        flagged_keys = lookup.distinct().selectExpr("*", f"true AS {flag}")
        flagged = skew_join(flagged, flagged_keys, lookup.columns, "left")
    failure_conditions = {
        "bad_number": r"(flight_number RLIKE r'\A[1-9][0-9]*\z') IS NOT TRUE",
        "unknown_origin": "origin_known IS NULL",
        "unknown_destination": "destination_known IS NULL",
        "same_airport": "origin_iata = destination_iata",
        "no_airline": "coalesce(airline, '') = ''",
        "unknown_aircraft": "aircraft_known IS NULL",
        "repeated_key": "key_repeats",
    }
    reasons_sql = ", ".join(
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in failure_conditions.items()
    )
    non_key_columns = [column for column in flights.columns if column not in flight_key]
    return flagged.selectExpr(
        *flight_key, *non_key_columns, f"concat_ws(',', {reasons_sql}) AS reasons"
    )


def validate_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the stored flights, write passed and failed tables, and return the failed rows."""
    folder = f"{resolve_output_dir(spark, output_dir)}/validated_flights"
    checked = materialize(
        check_flights(*read_tables(spark, data_dir, "flights", "airports", "aircrafts"))
    )
    _, failed = run_concurrently(
        spark,
        partial(
            replace_table,
            checked.where("reasons = ''").drop("reasons"),
            f"{folder}/passed",
        ),
        partial(replace_table, checked.where("reasons != ''"), f"{folder}/failed"),
    )
    return failed.drop("loaded_at")


def find_double_booked_seats(tickets: DataFrame) -> DataFrame:
    """Return the seats assigned to more than one passenger by their current tickets."""
    return (
        current_seats(tickets)
        .where("seat_number IS NOT NULL")
        .groupBy("flight_number", "seat_number")
        .agg(
            expr("count(*) AS holder_count"),
            expr("min_by(passenger_id, ticket_seq) AS first_holder"),
            expr("max_by(passenger_id, ticket_seq) AS last_holder"),
        )
        .where("holder_count > 1")
    )


def seat_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double-booked seats per flight number after applying ticket reissues."""
    return find_double_booked_seats(read_table(spark, data_dir, "tickets"))
