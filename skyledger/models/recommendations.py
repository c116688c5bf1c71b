"""Recommend destinations based on the travel history of similar passengers.

Passengers tend to stay with one airline, so peer groups are defined by most frequent airline.
Destinations are ranked once per peer group, and each passenger gets the top ones they haven't
visited. This avoids pairwise passenger comparisons and a passenger-destination cross join, and
every array is bounded by the number of destination codes.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, mode, posexplode

from skyledger.models.evaluation import report_evaluation
from skyledger.operators.joins import skew_join
from skyledger.plans.blocks import (
    get_distinct_bookings,
    join_flights,
    count_tickets_by_flight,
)
from skyledger.sinks.tables import replace_table
from skyledger.sources.tables import read_tables
from skyledger.workspace import materialize, resolve_output_dir, run_concurrently


def build_recommendations(
    tickets: DataFrame, flights: DataFrame, test_year: str, top_n: int
) -> DataFrame:
    """Build destination arrays for each passenger who flew before ``test_year``.

    ``recommended`` is the model output. ``popular`` is the baseline: the unvisited destinations
    with the most visitors. ``new`` is the ground truth: destinations the passenger first visited
    after the training period.
    """
    flights = flights.where("destination_iata IS NOT NULL").withColumn(
        "trains", col("flight_year") < test_year
    )
    histories = materialize(_build_travel_histories(tickets, flights))
    visitor_counts = materialize(
        histories.selectExpr("peers", "explode(visited) AS destination_iata")
        .groupBy("peers", "destination_iata")
        .count()
        .join(
            _compute_damping_factors(tickets, flights.where("trains")),
            "destination_iata",
        )
    )
    popularity = (
        visitor_counts.groupBy("destination_iata")
        .agg(expr("sum(count) AS count"))
        .selectExpr(_ranking_sql("count"))
    )
    # Fall back to popular destinations when the peer group yields too few candidates.
    candidates_sql = f"array_union({_top_unvisited_sql('ranking', top_n)}, popular)"
    return (
        skew_join(histories, _rank_by_peer_group(visitor_counts), "peers")
        .withColumn("popularity", popularity.scalar())
        .selectExpr(
            "passenger_id",
            f"{_top_unvisited_sql('popularity', top_n)} AS popular",
            f"slice({candidates_sql}, 1, {top_n}) AS recommended",
            "array_except(visited_later, visited) AS new",
        )
    )


def _build_travel_histories(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Return each passenger's peer group and destinations in the training and test periods.

    Both join inputs are deduplicated first, so repeated bookings and flight numbers reused for
    the same destination don't cause join fan-out.
    """
    routes = flights.groupBy("flight_number", "destination_iata").agg(
        expr("any(trains) AS trains"),
        expr("min(if(trains, coalesce(airline, ''), NULL)) AS airline"),
    )
    return (
        join_flights(get_distinct_bookings(tickets), routes, probe=tickets)
        .groupBy("passenger_id")
        .agg(
            mode("airline", deterministic=True).alias("peers"),
            expr("collect_set(if(trains, destination_iata, NULL)) AS visited"),
            expr("collect_set(if(trains, NULL, destination_iata)) AS visited_later"),
        )
        .where("peers IS NOT NULL")
    )


def _compute_damping_factors(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute the ratio of geometric to arithmetic mean tickets per flight for each destination.

    The ratio is 1 when all flights have the same ticket count, whatever that count is, and drops
    as tickets concentrate on a few flights. Without it, the destination of a placeholder flight
    number would rank first for everyone.
    """
    return (
        skew_join(flights, count_tickets_by_flight(tickets), "flight_number")
        .groupBy("destination_iata")
        .agg(expr("exp(avg(ln(ticket_count))) / avg(ticket_count) AS damping"))
    )


def _rank_by_peer_group(visitor_counts: DataFrame) -> DataFrame:
    """Rank each peer group's destinations by in-group share plus global share of damped visits."""
    weight = expr("count * damping")
    total_weight = F.sum(weight)
    peer_share = weight / total_weight.over(Window.partitionBy("peers"))
    global_share = (
        total_weight.over(Window.partitionBy("destination_iata"))
        / visitor_counts.select(total_weight).scalar()
    )
    # Round so that floating-point summation order doesn't affect tie-breaking.
    scored = visitor_counts.withColumn("score", F.round(peer_share + global_share, 12))
    return materialize(
        scored.groupBy("peers").agg(expr(f"{_ranking_sql('score')} AS ranking"))
    )


def _ranking_sql(score_col: str) -> str:
    return f"sort_array(collect_list(struct(-{score_col}, destination_iata))).destination_iata"


def _top_unvisited_sql(ranking_col: str, top_n: int) -> str:
    candidates_sql = f"slice({ranking_col}, 1, size(visited) + {top_n})"
    return f"slice(array_except({candidates_sql}, visited), 1, {top_n})"


def recommend_destinations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_year: str = "2023",
    count: int = 5,
) -> DataFrame:
    """Write recommendations per passenger and evaluate them on flights from ``test_year`` on."""
    recommendations_dir = f"{resolve_output_dir(spark, output_dir)}/recommendations"
    recommendations = build_recommendations(
        *read_tables(spark, data_dir, "tickets", "flights"), test_year, count
    )
    exploded_df = recommendations.select(
        "passenger_id", posexplode("recommended")
    ).selectExpr("passenger_id", "pos + 1 AS position", "col AS destination_iata")
    hit_exprs = (
        f"arrays_overlap({column}, new)" for column in ("recommended", "popular")
    )
    written_df, _ = run_concurrently(
        spark,
        partial(replace_table, exploded_df, f"{recommendations_dir}/destinations"),
        partial(
            report_evaluation,
            recommendations.where("size(new) > 0"),
            "hit rate",
            *hit_exprs,
            recommendations_dir,
        ),
    )
    return written_df
