"""Traffic reports by route, airline, airport, country and aircraft type."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, greatest, least, try_divide

from skyledger.operators.joins import skew_join
from skyledger.operators.picking import top_n_per_key
from skyledger.operators.unions import union_sizes
from skyledger.plans.blocks import (
    ROUTE_KEYS,
    get_latest_passenger_ages,
    current_aircrafts,
    get_latest_airports,
    held,
    filter_valid_months,
    cast_flight_number_to_string,
    with_airport_details,
    with_ticket_count,
)
from skyledger.plans.enrichment import aggregate_ticket_totals
from skyledger.sources.tables import read_tables


def aggregate_route_traffic(
    flights: DataFrame,
    tickets: DataFrame,
    passengers: DataFrame,
    airports: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Aggregate flights, airlines, tickets, mean passenger age and distance per directed route."""
    ages = get_latest_passenger_ages(passengers, as_of).selectExpr(
        "passenger_id", "age AS age_sum", "bigint(age IS NOT NULL) AS age_count"
    )
    ticket_totals = cast_flight_number_to_string(aggregate_ticket_totals(tickets, ages))
    routes = (
        skew_join(
            flights.dropna(subset=ROUTE_KEYS), ticket_totals, "flight_number", "left"
        )
        .groupBy(*ROUTE_KEYS)
        .agg(
            expr("count(*) AS flight_count"),
            expr("count(DISTINCT airline) AS airline_count"),
            expr("coalesce(sum(ticket_count), 0) AS ticket_count"),
            expr("try_divide(sum(age_sum), sum(age_count)) AS mean_age"),
        )
    )
    return with_airport_details(routes, get_latest_airports(airports)).select(
        *routes.columns, "distance"
    )


def route_traffic(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report flights, tickets, mean passenger age and distance for every route."""
    tables = read_tables(
        spark, data_dir, "flights", "tickets", "passengers", "airports"
    )
    return aggregate_route_traffic(*tables, as_of)


def aggregate_airline_traffic(
    flights: DataFrame, tickets: DataFrame, airports: DataFrame
) -> DataFrame:
    """Roll up flights, routes, tickets and distance by month, year, airline and grand total."""
    rollup_keys = ["airline", "flight_year", "flight_month"]
    # A rollup duplicates its input once per level, so pre-aggregate flights by route and month.
    monthly_routes = (
        with_ticket_count(flights, tickets)
        .groupBy(*rollup_keys, *ROUTE_KEYS)
        .agg(
            expr("count(*) AS flight_count"), expr("sum(ticket_count) AS ticket_count")
        )
    )
    measures = {
        "flight_count": "sum(flight_count)",
        "route_count": "count(DISTINCT origin_iata, destination_iata)",
        "ticket_count": "sum(ticket_count)",
        "total_distance": "sum(distance * flight_count)",
    }
    level_expr = """CASE WHEN grouping(airline) = 1 THEN 'total'
                    WHEN grouping(flight_year) = 1 THEN 'airline'
                    WHEN grouping(flight_month) = 1 THEN 'year'
                    ELSE 'month' END AS level"""
    return (
        with_airport_details(monthly_routes, get_latest_airports(airports))
        .rollup(*rollup_keys)
        .agg(
            expr(level_expr),
            *(expr(f"{sql} AS {name}") for name, sql in measures.items()),
        )
        .select("level", *rollup_keys, *measures)
    )


def airline_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic per airline and month, with year and airline subtotals and a grand total."""
    return aggregate_airline_traffic(
        *read_tables(spark, data_dir, "flights", "tickets", "airports")
    )


def aggregate_airport_traffic(flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Aggregate monthly airport traffic, with prior-year and rolling 12-month ticket counts."""
    # The window runs over monthly aggregates, so its partitions stay small even for large hubs.
    airport_window = Window.partitionBy("airport_iata").orderBy("month_index")
    return (
        with_ticket_count(filter_valid_months(flights), tickets)
        .selectExpr(
            "*",
            "posexplode(array(origin_iata, destination_iata)) AS (end, airport_iata)",
        )
        .where("airport_iata IS NOT NULL")
        .groupBy("airport_iata", "flight_year", "flight_month", "month_index")
        .agg(
            expr("count_if(end = 0) AS departures"),
            expr("count_if(end = 1) AS arrivals"),
            expr("sum(ticket_count) AS ticket_count"),
        )
        .withColumns(
            {
                "tickets_year_before": F.sum("ticket_count").over(
                    airport_window.rangeBetween(-12, -12)
                ),
                "tickets_12_months": F.sum("ticket_count").over(
                    airport_window.rangeBetween(-11, 0)
                ),
            }
        )
        .drop("month_index")
    )


def airport_monthly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly departures, arrivals and tickets per airport, with yearly comparisons."""
    return aggregate_airport_traffic(
        *read_tables(spark, data_dir, "flights", "tickets")
    )


def aggregate_country_traffic(
    flights: DataFrame, tickets: DataFrame, airports: DataFrame
) -> DataFrame:
    """Aggregate yearly flights, tickets, distinct passengers and outbound share by country pair."""
    flow_keys = ["flight_year", "origin_country", "destination_country"]
    flights_with_countries = with_airport_details(
        flights, get_latest_airports(airports), ["country"]
    ).where("origin_country IS NOT NULL AND destination_country IS NOT NULL")
    volumes = (
        with_ticket_count(flights_with_countries, tickets)
        .groupBy(*flow_keys)
        .agg(
            expr("count(*) AS flight_count"), expr("sum(ticket_count) AS ticket_count")
        )
    )
    passenger_counts = union_sizes(
        held(tickets).selectExpr(
            "string(flight_number) AS owner", "passenger_id AS element"
        ),
        flights_with_countries.withColumnRenamed("flight_number", "owner"),
        flow_keys,
    ).withColumnRenamed("size", "passenger_count")
    outbound_total = F.sum("ticket_count").over(
        Window.partitionBy("flight_year", "origin_country")
    )
    return (
        volumes.join(passenger_counts, flow_keys, "left")
        .fillna(0, "passenger_count")
        .withColumn("outbound_share", try_divide("ticket_count", outbound_total))
    )


def country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the yearly flows of flights, tickets and distinct passengers between countries."""
    return aggregate_country_traffic(
        *read_tables(spark, data_dir, "flights", "tickets", "airports")
    )


def rank_busiest_airport_pairs(
    flights: DataFrame, tickets: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` undirected airport pairs by tickets for each airline and year."""
    group_keys = ["airline", "flight_year"]
    pair_keys = ["airport_a", "airport_b"]
    valid_flights = flights.where(
        "airline IS NOT NULL AND origin_iata != destination_iata"
    )
    pair_totals = (
        with_ticket_count(valid_flights, tickets)
        .withColumns(
            {"airport_a": least(*ROUTE_KEYS), "airport_b": greatest(*ROUTE_KEYS)}
        )
        .groupBy(*group_keys, *pair_keys)
        .agg(
            expr("count(*) AS flight_count"), expr("sum(ticket_count) AS ticket_count")
        )
    )
    top_pairs = top_n_per_key(
        pair_totals, group_keys, [desc("ticket_count"), *pair_keys], count
    )
    return top_pairs.select(
        *group_keys, "position", *pair_keys, "flight_count", "ticket_count"
    )


def top_routes_per_airline(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """List each airline's busiest airport pairs per year, by tickets."""
    return rank_busiest_airport_pairs(
        *read_tables(spark, data_dir, "flights", "tickets"), count
    )


def aggregate_aircraft_type_usage(
    aircrafts: DataFrame, flights: DataFrame, tickets: DataFrame, airports: DataFrame
) -> DataFrame:
    """Aggregate fleet size, idle aircraft, flights, mean distance and median tickets by type."""
    fleet = current_aircrafts(aircrafts).select("aircraft_id", "aircraft_type")
    active_aircraft = (
        flights.select("aircraft_id").distinct().selectExpr("*", "true AS flies")
    )
    fleet_sizes = (
        fleet.join(active_aircraft, "aircraft_id", "left")
        .groupBy("aircraft_type")
        .agg(
            expr("count(*) AS aircraft_count"),
            expr("count_if(flies IS NULL) AS idle_count"),
        )
    )
    enriched_flights = with_airport_details(
        with_ticket_count(flights, tickets), get_latest_airports(airports)
    )
    # The exact median keeps one counter per distinct ticket count, not one value per flight.
    usage_stats = (
        skew_join(enriched_flights, fleet, "aircraft_id")
        .groupBy(expr("aircraft_type AS flown_type"))
        .agg(
            expr("count(*) AS flight_count"),
            expr("avg(distance) AS mean_distance"),
            expr("median(nullif(ticket_count, 0)) AS median_tickets"),
        )
    )
    joined = fleet_sizes.join(usage_stats, expr("aircraft_type <=> flown_type"), "left")
    return joined.drop("flown_type").fillna(0, "flight_count")


def aircraft_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fleet size, idle aircraft, distance flown and median load per aircraft type."""
    tables = read_tables(spark, data_dir, "aircrafts", "flights", "tickets", "airports")
    return aggregate_aircraft_type_usage(*tables)
