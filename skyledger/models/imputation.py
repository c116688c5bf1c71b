"""Impute missing passenger ages and aircraft types.

Both jobs return the imputed rows (role ``imputed``) and the held-out rows used for evaluation
(role ``test``).
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from skyledger.models.evaluation import SEED, report_evaluation, assign_split_role
from skyledger.operators.joins import skew_join
from skyledger.plans.blocks import (
    current_aircrafts,
    count_tickets_by_flight,
    get_airports_with_valid_coordinates,
    with_age,
    with_airport_details,
)
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import materialize, materialize_with_metric, resolve_output_dir

# Ages above this indicate a placeholder or mistyped birth date.
MAX_AGE = 110


def estimate_ages(passengers: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return non-training rows with ``predicted_age`` and the training median as ``baseline``.

    First-name popularity varies over time, so the estimate is the median age of passengers with
    the same first name, smoothed slightly towards the global median for rare names.
    """
    labelled = with_age(passengers, as_of).selectExpr(
        "passenger_seq",
        "lower(trim(first_name)) AS name",
        f"if(age BETWEEN 0 AND {MAX_AGE}, age, NULL) AS age",
    )
    # An exact median keeps one counter per distinct age, so its state is small for any group.
    split_df, median_age = materialize_with_metric(
        assign_split_role(labelled, "age", "passenger_seq"),
        f"coalesce(median(if(role = 'train', age, NULL)), {MAX_AGE / 2})",
    )
    age_by_name = (
        split_df.where("role = 'train'")
        .groupBy("name")
        .agg(
            expr(
                f"(median(age) * count(*) + {median_age} / 4) / (count(*) + 1 / 4) AS typical"
            )
        )
    )
    return skew_join(
        split_df.where("role != 'train'"), materialize(age_by_name), "name", "left"
    ).selectExpr(
        "passenger_seq",
        "role",
        "age",
        f"coalesce(typical, {median_age}) AS predicted_age",
        f"{median_age}d AS baseline",
    )


def impute_passenger_age(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Impute age from first name for passengers with a missing or invalid birth date."""
    estimates = estimate_ages(read_table(spark, data_dir, "passengers"), as_of)
    report_evaluation(
        estimates.where("role = 'test'"),
        "mean absolute error",
        model="abs(age - predicted_age)",
        baseline="abs(age - baseline)",
        folder=f"{resolve_output_dir(spark, output_dir)}/imputed_ages",
    )
    return estimates.drop("baseline")


def build_aircraft_profiles(
    aircrafts: DataFrame, flights: DataFrame, tickets: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return mean distance and mean log ticket count per aircraft with flights (-1 if unknown)."""
    flights_with_counts = skew_join(
        flights, count_tickets_by_flight(tickets), "flight_number", "left"
    )
    flight_stats = (
        with_airport_details(
            flights_with_counts, get_airports_with_valid_coordinates(airports)
        )
        .groupBy("aircraft_id")
        .agg(
            expr("coalesce(avg(distance), -1) AS distance"),
            expr("coalesce(avg(ln(ticket_count)), -1) AS log_tickets"),
        )
    )
    return (
        current_aircrafts(aircrafts)
        .drop("aircraft_name")
        .join(flight_stats, "aircraft_id")
    )


def estimate_types(profiles: DataFrame) -> DataFrame:
    """Return non-training rows with ``predicted_type`` and the training mode as ``baseline``."""
    split_df, most_common_type = materialize_with_metric(
        assign_split_role(profiles, "aircraft_type", "aircraft_seq"),
        "mode(if(role = 'train', aircraft_type, NULL), true)",
    )
    inference_df = split_df.where("role != 'train'").withColumn(
        "baseline", lit(most_common_type).cast("string")
    )
    if most_common_type is None:
        predictions = inference_df.withColumn("predicted_type", col("baseline"))
    else:
        train_df = split_df.where("role = 'train'")
        indexer = StringIndexer(inputCol="aircraft_type", outputCol="label").fit(
            train_df
        )
        assembler = VectorAssembler(
            inputCols=["distance", "log_tickets"], outputCol="features"
        )
        tree = DecisionTreeClassifier(
            maxDepth=6, maxBins=64, minWeightFractionPerNode=0.01
        )
        model = Pipeline(stages=[assembler, tree.setSeed(SEED)]).fit(
            indexer.transform(train_df)
        )
        label_decoder = IndexToString(inputCol="prediction", outputCol="predicted_type")
        predictions = label_decoder.setLabels(indexer.labels).transform(
            model.transform(inference_df)
        )
    return predictions.select(
        "aircraft_id", "role", "aircraft_type", "predicted_type", "baseline"
    )


def impute_aircraft_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing aircraft types from flight distance and ticket sales."""
    tables = read_tables(spark, data_dir, "aircrafts", "flights", "tickets", "airports")
    estimates = estimate_types(build_aircraft_profiles(*tables))
    report_evaluation(
        estimates.where("role = 'test'"),
        "accuracy",
        model="aircraft_type <=> predicted_type",
        baseline="aircraft_type <=> baseline",
        folder=f"{resolve_output_dir(spark, output_dir)}/imputed_types",
    )
    return estimates.drop("baseline")
