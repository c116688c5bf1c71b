"""Route analysis: distances, alternate airports, connections and service history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    explode,
    expr,
    lag,
    row_number,
    size,
)

from skyledger.functions.geo import great_circle_km, point_from_columns
from skyledger.functions.sets import union_agg
from skyledger.operators.joins import blocked_join, skew_join
from skyledger.operators.neighbours import nearest_neighbours
from skyledger.plans.blocks import (
    ROUTE_KEYS,
    filter_valid_months,
    get_airports_with_finite_coordinates,
    get_airports_with_valid_coordinates,
    with_airport_details,
)
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import materialize

_AIRLINE_YEAR_KEY = ["airline", "flight_year"]


def compute_route_lengths(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute route lengths in degrees and kilometres between airports with valid coordinates."""
    routes = flights.groupBy(*ROUTE_KEYS).agg(expr("count(*) AS flight_count"))
    return (
        with_airport_details(routes, get_airports_with_valid_coordinates(airports))
        .where("distance IS NOT NULL")
        .select(
            *routes.columns,
            expr("distance AS planar_degrees"),
            great_circle_km(
                point_from_columns("origin"), point_from_columns("destination")
            ).alias("great_circle_km"),
            expr("abs(origin_lon - destination_lon) > 180 AS crosses_antimeridian"),
        )
    )


def route_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report great-circle and published planar route lengths, and flag antimeridian crossings."""
    return compute_route_lengths(*read_tables(spark, data_dir, "flights", "airports"))


def find_nearest_alternates(
    flights: DataFrame, airports: DataFrame, count: int
) -> DataFrame:
    """Find each airport's ``count`` nearest neighbours among those an airline serves in a year."""
    served_airports = (
        flights.where("airline IS NOT NULL")
        .select(*_AIRLINE_YEAR_KEY, explode(array(*ROUTE_KEYS)).alias("airport_iata"))
        .distinct()
    )
    coordinates = get_airports_with_finite_coordinates(airports).select(
        "airport_iata", "lat", "lon"
    )
    neighbours = nearest_neighbours(
        skew_join(served_airports, coordinates, "airport_iata"),
        _AIRLINE_YEAR_KEY,
        "airport_iata",
        count,
    )
    return neighbours.withColumnRenamed("neighbour", "alternate_iata")


def nearest_alternate_airports(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """For each airport an airline serves in a year, find the nearest others that it serves."""
    return find_nearest_alternates(
        *read_tables(spark, data_dir, "flights", "airports"), count
    )


def find_indirect_connections(flights: DataFrame) -> DataFrame:
    """Find airport pairs with a one-stop connection but no direct flight, per airline and year.

    Both legs must operate in the same month. Flights are first aggregated to yearly routes with
    their months, so the self-join produces each path once, however many flights and months it has.
    """
    routes = materialize(
        flights.where("airline IS NOT NULL AND origin_iata != destination_iata")
        .groupBy(*_AIRLINE_YEAR_KEY, *ROUTE_KEYS)
        .agg(expr("sort_array(collect_set(flight_month)) AS months"))
    )
    inbound = routes.withColumnsRenamed(
        {"destination_iata": "stop", "months": "months_in"}
    )
    outbound = routes.withColumnsRenamed(
        {"origin_iata": "stop", "months": "months_out"}
    )
    return (
        blocked_join(
            inbound, outbound, [*_AIRLINE_YEAR_KEY, "stop"], spread_by="origin_iata"
        )
        .where(
            "origin_iata != destination_iata AND arrays_overlap(months_in, months_out)"
        )
        .withColumn("shared", array_intersect("months_in", "months_out"))
        .groupBy(*_AIRLINE_YEAR_KEY, *ROUTE_KEYS)
        .agg(
            expr("count(*) AS stop_count"),
            size(union_agg("shared")).cast("bigint").alias("month_count"),
            expr("min_by(stop, struct(-size(shared), stop)) AS best_stop"),
        )
        .join(routes, [*_AIRLINE_YEAR_KEY, *ROUTE_KEYS], "anti")
    )


def one_stop_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport pairs an airline serves with one stop but not directly, and the best stop."""
    return find_indirect_connections(read_table(spark, data_dir, "flights"))


def compute_service_periods(flights: DataFrame) -> DataFrame:
    """Find periods of consecutive service months per airline and route, and the gap before each."""
    service_key = ["airline", *ROUTE_KEYS]
    # The windows run over monthly aggregates, so even the busiest route has a small partition.
    service_window = Window.partitionBy(*service_key)
    # Gaps and islands: this offset is constant across consecutive months and grows by each gap.
    island_id = col("month_index") - row_number().over(
        service_window.orderBy("month_index")
    )
    return (
        filter_valid_months(flights.dropna(subset=service_key))
        .groupBy(
            *service_key,
            "month_index",
            expr("concat(flight_year, '-', flight_month) AS month"),
        )
        .count()
        .withColumn("missed", island_id)
        .groupBy(*service_key, "missed")
        .agg(
            expr("min(month) AS first_month"),
            expr("max(month) AS last_month"),
            expr("count(*) AS month_count"),
            expr("sum(count) AS flight_count"),
        )
        .withColumn(
            "months_paused",
            col("missed") - lag("missed").over(service_window.orderBy("missed")),
        )
        .drop("missed")
    )


def route_service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each airline started, paused and resumed service on each route."""
    return compute_service_periods(read_table(spark, data_dir, "flights"))
