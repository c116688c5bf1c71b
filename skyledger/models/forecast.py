"""Forecast departures per airport using monthly seasonality and a linear trend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyledger.plans.blocks import filter_valid_months
from skyledger.sources.tables import read_table
from skyledger.workspace import materialize_with_metric


def compute_departure_forecasts(flights: DataFrame) -> DataFrame:
    """Compute a least-squares forecast for the twelve months after the last year with flights.

    The history is treated as whole years, which gives a closed-form fit: each month's level is its
    mean across years, and the trend comes from the yearly totals. Months without flights contribute
    zero to both sums, so a single aggregation fits all airports without gap filling.
    """
    monthly_counts, (first_year, last_year) = materialize_with_metric(
        filter_valid_months(flights.where("origin_iata IS NOT NULL"))
        .selectExpr(
            "origin_iata", "int(flight_year) AS year", "int(flight_month) AS month"
        )
        .groupBy("origin_iata", "year", "month")
        .count(),
        "array(coalesce(min(year), 0), coalesce(max(year), 0))",
    )
    num_years = last_year - first_year + 1
    mean_year = (first_year + last_year) / 2
    # Sum of squared deviations from the mean year, over all months. With a single year this is
    # zero and there is no trend, so fall back to 1 to avoid dividing by zero.
    sum_of_squares = num_years * (num_years**2 - 1) or 1
    totals_sql = ", ".join(
        f"sum(if(month = {month}, count, 0))" for month in range(1, 13)
    )
    return (
        monthly_counts.groupBy("origin_iata")
        .agg(
            expr(
                f"sum(count * (year - {mean_year}d)) / {sum_of_squares} AS yearly_trend"
            ),
            expr(f"array({totals_sql}) AS totals"),
        )
        .selectExpr("*", "posexplode(totals) AS (month, total)")
        .selectExpr(
            "origin_iata AS airport_iata",
            f"{last_year + 1} AS forecast_year",
            "month + 1 AS forecast_month",
            f"round(total / {num_years} + yearly_trend * {last_year + 1 - mean_year}d, 6) AS departures",
        )
    )


def forecast_airport_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonal trend model per airport and forecast the next year's departures."""
    return compute_departure_forecasts(read_table(spark, data_dir, "flights"))
