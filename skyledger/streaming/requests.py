"""Windowed lookup demand metrics, computed from the request log stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date, window

from skyledger.operators.joins import skew_join
from skyledger.schemas import Schema
from skyledger.sinks.tables import BatchTable, KeyedTable
from skyledger.sources.tables import stream_table
from skyledger.streaming.runner import RUN_ONCE, Pace, run_stream
from skyledger.workspace import resolve_output_dir

REFRESH_INTERVAL = "20 minutes"

_WINDOW_KEY = ["window_start", "endpoint"]
_REQUESTS_SCHEMA: Schema = {
    "request_id": "bigint",
    "window_start": "timestamp_ntz",
    "endpoint": "string",
    "flight_param": "string",
    "request_date": "date",
}
DEMAND_SCHEMA: Schema = {
    "window_start": "timestamp_ntz",
    "endpoint": "string",
    "request_count": "bigint",
    "top_param": "string",
    "top_count": "bigint",
}


def aggregate_demand_by_window(requests: DataFrame) -> DataFrame:
    """Return the request count and most frequent parameter for each window and endpoint."""
    return (
        requests.groupBy(*_WINDOW_KEY, "flight_param")
        .count()
        .groupBy(*_WINDOW_KEY)
        .agg(
            expr("sum(count) AS request_count"),
            expr("min_by(flight_param, struct(-count, flight_param)) AS top_param"),
            expr("max(count) AS top_count"),
        )
    )


def stream_request_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = RUN_ONCE,
) -> DataFrame:
    """Track deduplicated request counts and the top flight number per window and endpoint."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/request_demand"
    requests = BatchTable(
        spark, f"{job_dir}/requests", _REQUESTS_SCHEMA, ["request_date"]
    )
    demand = KeyedTable(spark, f"{job_dir}/demand", DEMAND_SCHEMA, _WINDOW_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests.append_unseen(batch_df, batch_id)
        new_requests = requests.read_batches([batch_id])
        same_day_requests = requests.read_near(new_requests, before=batch_id)
        earlier_requests = skew_join(
            same_day_requests,
            new_requests.select(*_WINDOW_KEY).distinct(),
            _WINDOW_KEY,
            "semi",
        )
        demand.upsert(
            aggregate_demand_by_window(new_requests.union(earlier_requests)), batch_id
        )

    request_stream = (
        stream_table(spark, data_dir, "flight_requests", pace.files_per_batch)
        .withColumn("window_start", window("requested_at", REFRESH_INTERVAL)["start"])
        .withColumn("request_date", to_date("window_start"))
    )
    run_stream(request_stream, process_batch, job_dir, pace)
    return demand.read()
