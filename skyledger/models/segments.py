"""Cluster passengers by age, flight frequency and share of business or first class tickets."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, log1p

from skyledger.models.evaluation import SEED
from skyledger.plans.blocks import get_latest_passenger_ages
from skyledger.sources.tables import read_tables
from skyledger.workspace import materialize_with_metric, resolve_output_dir


def build_passenger_features(
    passengers: DataFrame, tickets: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build clustering features for each passenger with a known age and at least one ticket."""
    ticket_stats = (
        tickets.groupBy("passenger_id")
        .agg(
            expr("count(DISTINCT flight_number) AS flight_count"),
            expr("count_if(cabin IN ('business', 'first')) / count(*) AS front_share"),
        )
        .withColumn("log_flights", log1p("flight_count"))
    )
    return (
        get_latest_passenger_ages(passengers, as_of)
        .where("age IS NOT NULL")
        .join(ticket_stats, "passenger_id")
    )


def fit_segments(features: DataFrame, num_segments: int) -> PipelineModel:
    """Fit a feature scaling and k-means pipeline that adds a ``segment`` column."""
    stages = [
        VectorAssembler(
            inputCols=["age", "log_flights", "front_share"], outputCol="unscaled"
        ),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=SEED
        ),
    ]
    return Pipeline(stages=stages).fit(features)


def segment_passengers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    count: int = 6,
) -> DataFrame:
    """Cluster passengers into ``count`` segments and save the fitted scaler and k-means model."""
    tables = read_tables(spark, data_dir, "passengers", "tickets")
    features, row_count = materialize_with_metric(
        build_passenger_features(*tables, as_of)
    )
    if row_count:
        model = fit_segments(features, count)
        model.write().overwrite().save(
            f"{resolve_output_dir(spark, output_dir)}/segment_model"
        )
        segmented = model.transform(features)
    else:
        segmented = features.withColumn("segment", lit(0))
    return segmented.select(
        "passenger_id", "age", "flight_count", "front_share", "segment"
    )
