"""Graph analysis of the airport network. Flights are aggregated to routes before iterating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyledger.operators.components import with_component, with_component_size
from skyledger.operators.joins import skew_join
from skyledger.operators.pagerank import pagerank
from skyledger.operators.paths import hop_counts, shortest_distances
from skyledger.plans.blocks import (
    ROUTE_KEYS,
    get_airports_with_finite_coordinates,
    with_airport_details,
)
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import materialize

_EDGE_COLUMNS = ["origin_iata AS source", "destination_iata AS target"]


def _build_weighted_edges(flights: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate flights to routes, excluding self-loops, with the flight count as ``weight``."""
    non_loop_flights = flights.where("origin_iata != destination_iata")
    return non_loop_flights.groupBy(*group_keys, *ROUTE_KEYS).agg(
        expr("count(*) AS weight")
    )


def rank_airports(flights: DataFrame, damping: float) -> DataFrame:
    """Compute each airport's PageRank and departure count, treating every flight as one edge."""
    ranks = pagerank(
        _build_weighted_edges(flights).selectExpr(*_EDGE_COLUMNS, "weight"), damping
    )
    return ranks.selectExpr("node AS airport_iata", "score", "out_weight AS departures")


def airport_pagerank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Rank airports by their importance in the flight network."""
    return rank_airports(read_table(spark, data_dir, "flights"), damping)


def compute_airline_components(flights: DataFrame) -> DataFrame:
    """Label each airport with its connected component and component size, per airline and year.

    A component is identified by its smallest IATA code.
    """
    group_keys = ["airline", "flight_year"]
    edges = flights.dropna(subset=[*group_keys, *ROUTE_KEYS]).selectExpr(
        *group_keys, "origin_iata AS a", "destination_iata AS b"
    )
    nodes = edges.selectExpr(
        *group_keys, "explode(array(a, b)) AS airport_iata"
    ).distinct()
    components = with_component(nodes, "airport_iata", edges, group_keys)
    return with_component_size(components, "airport_iata", group_keys)


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's yearly route network."""
    return compute_airline_components(read_table(spark, data_dir, "flights"))


def compute_min_leg_counts(flights: DataFrame) -> DataFrame:
    """Compute the minimum number of legs for every reachable pair of airports."""
    return hop_counts(_build_weighted_edges(flights).selectExpr(*_EDGE_COLUMNS)).toDF(
        *ROUTE_KEYS, "legs"
    )


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest flights needed to get from every airport to every other one."""
    return compute_min_leg_counts(read_table(spark, data_dir, "flights"))


def compute_hub_distances(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute shortest-path distances from each airline's hub, using only its own routes.

    The hub is the airport where the airline has the most departures.
    """
    routes = _build_weighted_edges(flights.where("airline IS NOT NULL"), "airline")
    edges = materialize(
        with_airport_details(routes, get_airports_with_finite_coordinates(airports))
        .where("distance IS NOT NULL")
        .selectExpr("airline", *_EDGE_COLUMNS, "distance AS length", "weight")
    )
    hubs = (
        edges.groupBy("airline", "source")
        .agg(expr("sum(weight) AS departures"))
        .groupBy("airline")
        .agg(expr("min_by(source, struct(-departures, source)) AS hub_iata"))
    )
    distances = shortest_distances(
        edges, hubs.withColumnRenamed("hub_iata", "node"), ["airline"]
    )
    return skew_join(distances, hubs, "airline").selectExpr(
        "airline", "node AS airport_iata", "hub_iata", "distance"
    )


def shortest_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest distance from each airline's main hub to every airport it can reach."""
    return compute_hub_distances(*read_tables(spark, data_dir, "flights", "airports"))
