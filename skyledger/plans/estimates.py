"""Approximate reports based on fixed-size sketches that can be merged across tasks."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from skyledger.operators.joins import skew_join, with_suffix
from skyledger.operators.numbering import number_rows
from skyledger.plans.blocks import (
    get_latest_airports,
    held,
    join_flights,
    cast_flight_number_to_string,
    with_airport_details,
    with_ticket_count,
)
from skyledger.sinks.tables import replace_table
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import (
    materialize_with_metric,
    resolve_output_dir,
    run_concurrently,
)

# Log2 of the sketch sizes. The standard errors are about 0.8% and 0.6%, respectively.
HLL_PRECISION = 14
THETA_PRECISION = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_monthly_passenger_sketches(
    tickets: DataFrame, flights: DataFrame
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the passenger ids per airline and month."""
    group_cols = ["airline", "flight_year", "flight_month"]
    # Pre-aggregate by flight number so a reused number fans out one sketch, not all its tickets.
    flight_sketches = (
        held(tickets)
        .groupBy("flight_number")
        .agg(hll_sketch_agg(xxhash64("passenger_id"), HLL_PRECISION).alias("sketch"))
    )
    flight_months = (
        flights.where("airline IS NOT NULL")
        .select("flight_number", *group_cols)
        .distinct()
    )
    return (
        skew_join(
            flight_months,
            cast_flight_number_to_string(flight_sketches),
            "flight_number",
        )
        .groupBy(*group_cols)
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_distinct_passengers(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct passengers per airline and year, plus an all-years row with a null year."""
    grouping_sets = [["airline", "flight_year"], ["airline"]]
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("passenger_estimate")
    return monthly_sketches.groupingSets(grouping_sets, "airline", "flight_year").agg(
        estimate
    )


def approx_distinct_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly passenger sketches per airline and estimate yearly and overall distinct counts."""
    sketches = build_monthly_passenger_sketches(
        *read_tables(spark, data_dir, "tickets", "flights")
    )
    path = f"{resolve_output_dir(spark, output_dir)}/passenger_sketches"
    return estimate_distinct_passengers(replace_table(sketches, path))


def estimate_flight_quantiles(
    flights: DataFrame,
    tickets: DataFrame,
    airports: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate quantiles of flight distance and ticket count per airline."""
    flights_with_counts = with_ticket_count(
        flights.where("airline IS NOT NULL"), tickets
    )
    measures = with_airport_details(
        flights_with_counts, get_latest_airports(airports)
    ).selectExpr("airline", "distance", "double(nullif(ticket_count, 0)) AS tickets")
    estimates = percentile_approx(
        "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        measures.unpivot("airline", None, "measure", "value")
        .where("value IS NOT NULL")
        .groupBy("airline", "measure")
        .agg(
            expr("count(*) AS value_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .selectExpr("*", "explode(estimates) AS (percent, estimate)")
        .select("airline", "measure", "percent", "value_count", "estimate")
    )


def approx_flight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of flight distance and ticket count per airline."""
    return estimate_flight_quantiles(
        *read_tables(spark, data_dir, "flights", "tickets", "airports")
    )


def heavy_values(rows: DataFrame, column: str, share: float) -> DataFrame:
    """Find heavy hitters: values in at least ``share`` of the rows where ``column`` is not null.

    A frequent-items sketch yields at most 2 / share candidates, with no false negatives. A
    second scan counts only the candidates, so the column's distinct values are never shuffled.
    """
    values = rows.selectExpr(f"{column} AS value").where("value IS NOT NULL")
    candidates = values.freqItems(["value"], share / 2).selectExpr(
        "explode(value_freqItems) AS candidate"
    )
    # All other values are grouped under a null candidate, so the counts sum to the total.
    counts, total_rows = materialize_with_metric(
        values.join(broadcast(candidates), expr("value = candidate"), "left")
        .groupBy("candidate")
        .count(),
        "coalesce(sum(count), 0)",
    )
    return counts.where(
        f"candidate IS NOT NULL AND count >= {share} * {total_rows}"
    ).selectExpr(
        f"'{column}' AS key_kind",
        "string(candidate) AS key_value",
        "count AS count_estimate",
        f"{total_rows}L AS total_rows",
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find hot flight numbers and passenger ids in the tickets, which are likely placeholders."""
    tickets = read_table(spark, data_dir, "tickets")
    key_cols = ("flight_number", "passenger_id")
    scans = (partial(heavy_values, tickets, key_col, share) for key_col in key_cols)
    return reduce(DataFrame.union, run_concurrently(spark, *scans))


def estimate_shared_passengers(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Estimate the passenger intersection and union of each airline pair using theta sketches."""
    flight_airlines = flights.select("flight_number", "airline").dropna().distinct()
    sketches = number_rows(
        join_flights(held(tickets), flight_airlines)
        .groupBy("airline")
        .agg(
            theta_sketch_agg(xxhash64("passenger_id"), THETA_PRECISION).alias("sketch")
        ),
        ["airline"],
    )
    # Join each airline to all positions before its own, so every pair appears exactly once.
    exploded_sketches = sketches.where("position > 1").withColumn(
        "position", expr("explode(sequence(1L, position - 1))")
    )
    union_estimate = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", THETA_PRECISION)
    )
    intersection_estimate = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        with_suffix(exploded_sketches, "b", ["position"])
        .join(with_suffix(sketches, "a", ["position"]), "position")
        .select(
            "airline_a",
            "airline_b",
            least(intersection_estimate, union_estimate).alias("shared_estimate"),
            union_estimate.alias("either_estimate"),
        )
    )


def approx_airline_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many passengers each pair of airlines has in common."""
    return estimate_shared_passengers(
        *read_tables(spark, data_dir, "tickets", "flights")
    )
