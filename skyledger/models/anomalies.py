"""Detect enriched flights whose metrics are outliers relative to comparable flights."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import skew_join
from skyledger.plans.enrichment import enrich_stored_flights
from skyledger.schemas import RECORD_SCHEMAS
from skyledger.workspace import materialize

# Measure name -> (SQL expression, minimum scale). The minimum keeps negligible deviations from
# being flagged in low-variance groups.
_MEASURES = {
    "tickets": ("log1p(coalesce(passengerCount, 0))", 0.1),
    "age": ("double(age)", 1.0),
    "distance": ("if(distance < double('inf'), sqrt(distance), NULL)", 0.5),
}
# The interquartile range (IQR) of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349
_OUTPUT_COLUMNS = [
    *RECORD_SCHEMAS["flights"],
    "year",
    "month",
    "aircraftType",
    "passengerCount",
    "age",
    "distance",
]


def score_flights(
    enriched_df: DataFrame, threshold: float, type_weight: float
) -> DataFrame:
    """Compute robust z-scores for tickets, age and distance; ``score`` is the largest magnitude.

    A z-score is the deviation from the peer group's median, scaled by its IQR, which is robust to
    outliers. Peers share an airline and aircraft type. Their quartiles are shrunk toward those of
    the whole aircraft type, weighted as ``type_weight`` flights, so small groups rely mostly on the
    type's statistics and large groups on their own. A missing ticket count is treated as zero.
    """
    measures_df = materialize(
        enriched_df.selectExpr(
            *_OUTPUT_COLUMNS,
            *(f"{expr} AS {name}_value" for name, (expr, _) in _MEASURES.items()),
            # Struct join keys are null-safe, so a null airline or type forms its own group.
            "struct(airline, aircraftType) AS fleet",
            "struct(aircraftType) AS type",
        )
    )
    joined_df = skew_join(measures_df, _quartiles(measures_df, "type"), "type")
    joined_df = skew_join(joined_df, _quartiles(measures_df, "fleet"), "fleet")
    quartiles = {
        f"{name}_quartiles": F.expr(
            f"""zip_with(fleet_peers.{name}, type_peers.{name}, (own, usual) ->
                (own * fleet_peers.{name}_count + usual * {type_weight})
                / (fleet_peers.{name}_count + {type_weight}))"""
        )
        for name in _MEASURES
    }
    z_scores = {
        f"{name}_z": F.expr(
            f"""({name}_value - {name}_quartiles[1]) / greatest(
                ({name}_quartiles[2] - {name}_quartiles[0]) / {_IQR_PER_SIGMA}, {min_scale})"""
        )
        for name, (_, min_scale) in _MEASURES.items()
    }
    reasons = ", ".join(
        f"if(abs({name}_z) > {threshold}, '{name}', NULL)" for name in _MEASURES
    )
    return (
        joined_df.withColumns(quartiles)
        .withColumns(z_scores)
        .selectExpr(
            *_OUTPUT_COLUMNS,
            "fleet_peers.flights AS peer_count",
            *z_scores,
            f"greatest({', '.join(f'abs({name})' for name in z_scores)}, 0) AS score",
            f"score > {threshold} AS unusual",
            f"concat_ws(',', {reasons}) AS reasons",
        )
    )


def _quartiles(measures_df: DataFrame, group_column: str) -> DataFrame:
    quartiles = ", ".join(
        f"percentile_approx({name}_value, array(0.25, 0.5, 0.75)) AS {name},"
        f" count({name}_value) AS {name}_count"
        for name in _MEASURES
    )
    summary = F.expr(
        f"struct(count(*) AS flights, {quartiles}) AS {group_column}_peers"
    )
    return measures_df.groupBy(group_column).agg(summary)


def flag_unusual_flights(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    threshold: float = 3.5,
    type_weight: float = 20.0,
) -> DataFrame:
    """Score each flight's ticket count, mean age and distance, and flag anomalies for review."""
    return score_flights(
        enrich_stored_flights(spark, data_dir, as_of), threshold, type_weight
    )
