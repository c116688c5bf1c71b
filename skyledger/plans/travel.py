"""Passenger reports on ages, frequent flyers, itineraries and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, row_number, sort_array

from skyledger.functions.sets import union_agg
from skyledger.operators.joins import skew_join, task_count
from skyledger.operators.numbering import number_within
from skyledger.plans.blocks import (
    ROUTE_KEYS,
    get_distinct_bookings,
    repartition_by_booking,
    get_latest_passenger_ages,
    get_latest_airports,
    current_passengers,
    held,
    filter_valid_months,
    join_flights,
    join_passengers,
    cast_flight_number_to_string,
    drop_null_flight_numbers,
    with_airport_details,
    with_parsed_birth_date,
)
from skyledger.sources.tables import read_tables
from skyledger.workspace import materialize

AGE_BANDS = {
    "age_0_17": "age BETWEEN 0 AND 17",
    "age_18_34": "age BETWEEN 18 AND 34",
    "age_35_49": "age BETWEEN 35 AND 49",
    "age_50_64": "age BETWEEN 50 AND 64",
    "age_65_up": "age >= 65",
    "age_unknown": "age IS NULL OR age < 0",
}


def count_tickets_by_age_band(
    flights: DataFrame,
    tickets: DataFrame,
    passengers: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Count tickets by passenger age band for each airline and year."""
    band_counts = (
        join_passengers(
            drop_null_flight_numbers(tickets),
            get_latest_passenger_ages(passengers, as_of),
            "left",
        )
        .groupBy("flight_number")
        .agg(
            *(
                expr(f"count_if({condition}) AS {band}")
                for band, condition in AGE_BANDS.items()
            )
        )
    )
    return (
        skew_join(flights, cast_flight_number_to_string(band_counts), "flight_number")
        .groupBy("airline", "flight_year")
        .agg(*(expr(f"sum({band}) AS {band}") for band in AGE_BANDS))
    )


def age_bands_by_airline(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report the age profile of each airline's tickets per year, one column per age band."""
    return count_tickets_by_age_band(
        *read_tables(spark, data_dir, "flights", "tickets", "passengers"), as_of
    )


def compute_ages_at_flight_month(
    flights: DataFrame, tickets: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Aggregate passenger ages per flight number and month, as of the first day of that month."""
    # Age on the first of a month depends only on the first month starting on or after birth.
    first_month = expr("year(born) * 12 + month(born) - if(day(born) = 1, 1, 0)")
    birth_months = current_passengers(
        with_parsed_birth_date(passengers).withColumn("first_month", first_month)
    )
    cohort_counts = (
        join_passengers(
            drop_null_flight_numbers(tickets),
            birth_months.select("passenger_id", "first_month"),
            "left",
        )
        .groupBy("flight_number", "first_month")
        .count()
    )
    flight_keys = ["flight_year", "flight_month", "flight_number"]
    flight_months = filter_valid_months(flights.select(*flight_keys).distinct())
    return (
        skew_join(
            cast_flight_number_to_string(cohort_counts), flight_months, "flight_number"
        )
        .withColumn("age", expr("floor((month_index - first_month) / 12)"))
        .withColumn("alive", expr("if(age >= 0, count, NULL)"))
        .groupBy(*flight_keys)
        .agg(
            expr("sum(count) AS ticket_count"),
            expr("sum(if(age BETWEEN 0 AND 17, count, 0)) AS minor_count"),
            expr("sum(if(age < 0, count, 0)) AS unborn_count"),
            expr("sum(if(age IS NULL, count, 0)) AS unknown_count"),
            expr("sum(age * alive) / sum(alive) AS mean_age"),
        )
    )


def age_at_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passenger ages at the time of flight, with counts of minors and negative ages."""
    return compute_ages_at_flight_month(
        *read_tables(spark, data_dir, "flights", "tickets", "passengers")
    )


def aggregate_passenger_travel(
    tickets: DataFrame, flights: DataFrame, airports: DataFrame
) -> DataFrame:
    """Aggregate tickets, flights, distance, countries and favourite airline per passenger ID."""
    # Pre-aggregate each flight number by airline and, separately, by country (the other column
    # is null). This limits fan-out when tickets are joined to a heavily reused flight number.
    subtotal_keys = ["airline", "destination_country"]
    flight_totals = (
        with_airport_details(flights, get_latest_airports(airports), ["country"])
        .groupingSets(
            [["flight_number", name] for name in subtotal_keys],
            "flight_number",
            *subtotal_keys,
        )
        .agg(
            expr("if(grouping(airline) = 0, count(*), 0) AS flights"),
            expr("if(grouping(airline) = 0, sum(distance), 0) AS distance"),
        )
    )
    num_partitions = task_count(tickets)
    # Count a passenger's tickets only on each flight number's first row to avoid double counting.
    row_no = row_number().over(
        Window.partitionBy("flight_number").orderBy(*subtotal_keys)
    )
    flight_totals = flight_totals.repartition(
        task_count(flights), "flight_number"
    ).withColumn("row_no", row_no)
    booking_counts = (
        repartition_by_booking(
            tickets.where("passenger_id IS NOT NULL"), num_partitions
        )
        .groupBy("flight_number", "passenger_id")
        .count()
    )
    subtotals = (
        join_flights(booking_counts, materialize(flight_totals), "left", probe=tickets)
        .withColumn("tickets", expr("if(row_no > 1, 0, count)"))
        .repartition(num_partitions, "passenger_id", *subtotal_keys)
        .groupBy("passenger_id", *subtotal_keys)
        .agg(*(F.sum(name).alias(name) for name in ("tickets", "flights", "distance")))
    )
    return (
        subtotals.repartition(num_partitions, "passenger_id")
        .groupBy("passenger_id")
        .agg(
            expr("coalesce(sum(tickets), 0) AS ticket_count"),
            expr("coalesce(sum(flights), 0) AS flight_count"),
            expr("coalesce(sum(distance), 0) AS total_distance"),
            expr("count(destination_country) AS country_count"),
            expr(
                "min(struct(airline IS NULL, -flights, airline)).airline AS favourite_airline"
            ),
        )
    )


def passenger_travel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each passenger's flights, distance, destination countries and favourite airline."""
    return aggregate_passenger_travel(
        *read_tables(spark, data_dir, "tickets", "flights", "airports")
    )


def build_itineraries(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Order each passenger's distinct legs and compare each leg with the previous one."""
    leg_keys = ["flight_year", "flight_month", "flight_number", *ROUTE_KEYS]
    legs = filter_valid_months(
        flights.dropna(subset=ROUTE_KEYS).select(*leg_keys).distinct()
    )
    passenger_legs = join_flights(
        get_distinct_bookings(repartition_by_booking(tickets)), legs, probe=tickets
    )
    ordered_legs = number_within(
        passenger_legs,
        ["passenger_id"],
        ["month_index", "flight_number", *ROUTE_KEYS],
        previous=["month_index", "destination_iata"],
    )
    return ordered_legs.selectExpr(
        "passenger_id",
        "position AS leg_no",
        *leg_keys,
        "month_index - previous_month_index AS months_since_previous",
        "origin_iata = previous_destination_iata AS continues",
    )


def passenger_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each passenger's legs in order, with the gap in months and whether they connect."""
    return build_itineraries(*read_tables(spark, data_dir, "tickets", "flights"))


def retention(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute yearly passenger retention per airline and cohort (year of first flight)."""
    # Collect years into small sets so a flight number reused every year doesn't fan out the join.
    flight_years = (
        flights.where("airline IS NOT NULL")
        .groupBy("flight_number", "airline")
        .agg(sort_array(collect_set("flight_year")).alias("years"))
    )
    passenger_years = (
        join_flights(held(tickets), flight_years)
        .groupBy("airline", "passenger_id")
        .agg(union_agg("years").alias("years"))
    )
    # Every member is active in the cohort year, so the maximum equals the cohort size.
    cohort_size = F.max("active_passengers").over(
        Window.partitionBy("airline", "cohort_year")
    )
    return (
        passenger_years.selectExpr(
            "airline",
            "array_min(years) AS cohort_year",
            "explode(years) AS flight_year",
        )
        .groupBy("airline", "cohort_year", "flight_year")
        .agg(expr("count(*) AS active_passengers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", expr("active_passengers / cohort_size"))
    )


def passenger_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airline's yearly passenger retention, with cohorts by year of first flight."""
    return retention(*read_tables(spark, data_dir, "tickets", "flights"))
