"""Predict ticket sales per flight.

Aircraft size, airline and season have multiplicative effects on sales, so the model is linear in
the log ticket count. The log transform also limits the influence of outliers caused by placeholder
flight numbers.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from skyledger.models.evaluation import report_evaluation
from skyledger.operators.joins import skew_join
from skyledger.plans.blocks import (
    current_aircrafts,
    count_tickets_by_flight,
    get_airports_with_valid_coordinates,
    with_airport_details,
)
from skyledger.sources.tables import read_tables
from skyledger.workspace import materialize_with_metric, resolve_output_dir

_FEATURES = ["airline", "aircraft_type", "flight_month", "distance_band"]
# Feature hashing keeps the model size fixed regardless of how many airline spellings occur.
_NUM_HASHED_FEATURES = 512


def build_demand_examples(
    flights: DataFrame, tickets: DataFrame, aircrafts: DataFrame, airports: DataFrame
) -> DataFrame:
    """Build labelled examples from flights that have tickets and a unique flight number.

    Duplicate flight numbers are excluded because their ticket counts span multiple flights.
    """
    duplicate_numbers = flights.groupBy("flight_number").count().where("count > 1")
    examples = skew_join(flights, duplicate_numbers, "flight_number", "anti")
    examples = skew_join(examples, count_tickets_by_flight(tickets), "flight_number")
    examples = skew_join(examples, current_aircrafts(aircrafts), "aircraft_id", "left")
    return with_airport_details(
        examples, get_airports_with_valid_coordinates(airports)
    ).selectExpr(
        "flight_number",
        "flight_year",
        "ticket_count",
        "ln(ticket_count) AS label",
        "airline",
        "flight_month",
        "aircraft_type",
        # Distance is a proxy for aircraft size, so it gets separate weights when the type is null.
        "concat_ws(' ', aircraft_type IS NULL, floor(sqrt(distance) / 2)) AS distance_band",
    )


def fit_demand_model(examples: DataFrame) -> PipelineModel:
    """Fit a ridge regression model in a single pass over the examples."""
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LinearRegression(solver="normal", regParam=0.01)
    return Pipeline(stages=[hasher, regression]).fit(examples)


def predict_demand(model_path: str, examples: DataFrame) -> DataFrame:
    """Add ``predicted_count`` using the model saved at ``model_path``."""
    model = PipelineModel.load(model_path)
    return model.transform(examples).withColumn("predicted_count", exp("prediction"))


def predict_passenger_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_year: str = "2023",
) -> DataFrame:
    """Predict ticket sales for ``test_year`` with a model trained on all other years, and save it."""
    model_dir = f"{resolve_output_dir(spark, output_dir)}/demand_model"
    tables = read_tables(spark, data_dir, "flights", "tickets", "aircrafts", "airports")
    examples, train_median = materialize_with_metric(
        build_demand_examples(*tables).withColumn(
            "held_out", col("flight_year") == test_year
        ),
        "median(if(held_out, NULL, ticket_count))",
    )
    if train_median is None:
        predictions = examples.where("held_out").withColumn("predicted_count", lit(0.0))
    else:
        fit_demand_model(examples.where("NOT held_out")).write().overwrite().save(
            f"{model_dir}/model"
        )
        predictions = predict_demand(f"{model_dir}/model", examples.where("held_out"))
    error_exprs = (
        f"abs(ticket_count - {estimate})"
        for estimate in ("predicted_count", train_median or 0)
    )
    report_evaluation(predictions, "mean absolute error", *error_exprs, model_dir)
    return predictions.select("flight_number", "ticket_count", "predicted_count")
