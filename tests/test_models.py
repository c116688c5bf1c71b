"""Tests that models score the right rows, beat baselines on held-out data and avoid leakage."""

from collections import Counter
from statistics import mean, median

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr

from skyledger import pinned
from skyledger.definitions import load_sql_definitions, with_shared_ctes
from skyledger.models import anomalies, demand, imputation, recommendations
from skyledger.schemas import ENRICHED_FLIGHTS_SCHEMA
from skyledger.sources.tables import read_table
from tests.brute_force import group_by_key
from tests.support import assert_same_rows, run_duckdb_query, collect_rows, write_tables


def select(data_dir: str, sql: str) -> list[tuple]:
    return collect_rows(run_duckdb_query(data_dir, with_shared_ctes(sql)))


def read_evaluation_metrics(spark, model_dir: str) -> tuple[float, float]:
    return tuple(
        spark.read.parquet(f"{model_dir}/evaluation")
        .select("model", "baseline")
        .first()
    )


@pytest.fixture
def has_signal(data_dir, awkward_dir):
    """Return False for the edge-case dataset, whose random rows have no learnable signal."""
    return data_dir != awkward_dir


def test_predicts_ticket_sales_for_held_out_year(
    spark, data_dir, output_dir, has_signal
):
    examples = select(
        data_dir,
        """SELECT flight_year = '2023', flight_number, sold FROM described_flights
           QUALIFY count(*) OVER (PARTITION BY flight_number) = 1 AND sold IS NOT NULL""",
    )
    rows = collect_rows(demand.predict_passenger_count(spark, data_dir, output_dir))
    assert_same_rows([row[:2] for row in rows], [row[1:] for row in examples if row[0]])
    assert all(0 <= predicted < float("inf") for *_, predicted in rows)
    if has_signal:
        train_median = median(count for held_out, _, count in examples if not held_out)
        mae = mean(abs(count - predicted) for _, count, predicted in rows)
        baseline = mean(abs(count - train_median) for _, count, _ in rows)
        assert mae <= 0.7 * baseline
        assert read_evaluation_metrics(
            spark, f"{output_dir}/demand_model"
        ) == pytest.approx((mae, baseline))


def test_predicts_ages_for_non_training_rows(spark, data_dir, output_dir, has_signal):
    ages = select(
        data_dir,
        "SELECT passenger_seq, if(age BETWEEN 0 AND 110, age, NULL) FROM aged_passengers",
    )
    rows = collect_rows(pinned.impute_passenger_age(spark, data_dir, output_dir))
    expected = [(seq, "imputed", age) for seq, age in ages if age is None]
    expected += [
        (seq, "test", age) for seq, age in ages if age is not None and seq % 5 == 0
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row[3] <= 110 for row in rows)
    train_median = median(age for seq, age in ages if age is not None and seq % 5)
    mae = mean(
        abs(age - predicted) for _, role, age, predicted in rows if role == "test"
    )
    baseline = mean(
        abs(age - train_median) for _, role, age, _ in rows if role == "test"
    )
    assert read_evaluation_metrics(
        spark, f"{output_dir}/imputed_ages"
    ) == pytest.approx((mae, baseline))
    assert not has_signal or mae <= 0.8 * baseline


def test_held_out_birth_dates_do_not_leak_into_predictions(spark, awkward_dir):
    passengers_df = read_table(spark, awkward_dir, "passengers")
    altered_df = passengers_df.withColumn(
        "birth_date", expr("if(passenger_seq % 5 = 0, '1 de mayo de 1920', birth_date)")
    )
    before_df, after_df = (
        imputation.estimate_ages(df).select("passenger_seq", "predicted_age")
        for df in (passengers_df, altered_df)
    )
    assert_same_rows(after_df, before_df)


def test_imputes_types_for_aircraft_with_flights(
    spark, data_dir, output_dir, has_signal
):
    fleet = select(
        data_dir,
        """SELECT aircraft_id, CASE WHEN aircraft_type IS NULL THEN 'imputed'
                                    WHEN aircraft_seq % 5 = 0 THEN 'test' END, aircraft_type
           FROM current_aircrafts SEMI JOIN flights USING (aircraft_id)""",
    )
    train_label_counts = Counter(label for _, role, label in fleet if role is None)
    rows = collect_rows(imputation.impute_aircraft_type(spark, data_dir, output_dir))
    assert_same_rows([row[:3] for row in rows], [row for row in fleet if row[1]])
    assert all(row[3] in train_label_counts for row in rows)
    if has_signal:
        test_rows = [
            (label, predicted) for _, role, label, predicted in rows if role == "test"
        ]
        accuracy = mean(label == predicted for label, predicted in test_rows)
        baseline = mean(
            label == train_label_counts.most_common(1)[0][0] for label, _ in test_rows
        )
        assert accuracy >= baseline + 0.15
        assert read_evaluation_metrics(
            spark, f"{output_dir}/imputed_types"
        ) == pytest.approx((accuracy, baseline))


def test_segments_are_compact_and_model_is_saved(
    spark, data_dir, output_dir, has_signal
):
    expected = select(
        data_dir,
        """SELECT passenger_id, age, count(DISTINCT flight_number),
                  count(*) FILTER (cabin IN ('business', 'first')) / count(*)
           FROM current_passengers JOIN tickets USING (passenger_id)
           WHERE age IS NOT NULL GROUP BY ALL""",
    )
    rows = collect_rows(pinned.segment_passengers(spark, data_dir, output_dir))
    assert_same_rows([row[:4] for row in rows], expected)

    features = np.array(
        [(age, np.log1p(flights), share) for _, age, flights, share, _ in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in rows])
    assert set(labels) == set(range(6))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    unexplained_variance = (
        distances[np.arange(len(rows)), labels].sum() / (features**2).sum()
    )
    assert not has_signal or unexplained_variance <= 0.36
    _, scaler, kmeans = PipelineModel.load(f"{output_dir}/segment_model").stages
    assert (len(scaler.std), len(kmeans.clusterCenters())) == (3, 6)


def test_passengers_with_identical_features_share_one_segment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        passengers=[(i, str(i), "Ana", "Paz", "5 de marzo de 1990") for i in range(3)],
        tickets=[(i, 1, str(i)) for i in range(3)],
    )
    assert (
        collect_rows(pinned.segment_passengers(spark, data_dir).select("segment"))
        == [(0,)] * 3
    )


def test_recommendations_are_unvisited_and_beat_popularity_baseline(
    spark, data_dir, output_dir, has_signal
):
    visits = select(
        data_dir,
        """SELECT DISTINCT flight_year < '2023', passenger_id, destination_iata
           FROM flights JOIN text_tickets USING (flight_number)
           WHERE passenger_id IS NOT NULL AND destination_iata IS NOT NULL""",
    )
    train_visits, test_visits = (
        group_by_key(v[1:] for v in visits if v[0] is is_train)
        for is_train in (True, False)
    )
    visitor_counts = Counter(code for codes in train_visits.values() for code in codes)
    popular = sorted(visitor_counts, key=lambda code: (-visitor_counts[code], code))
    rows = sorted(
        collect_rows(
            recommendations.recommend_destinations(spark, data_dir, output_dir)
        )
    )
    recs_by_passenger = group_by_key(
        (passenger_id, (rank, code)) for passenger_id, rank, code in rows
    )
    assert recs_by_passenger.keys() <= train_visits.keys()

    hits = []
    for passenger_id, visited in train_visits.items():
        unvisited = [code for code in popular if code not in visited]
        recommended = dict(recs_by_passenger.get(passenger_id, []))
        assert list(recommended) == list(range(1, min(5, len(unvisited)) + 1))
        assert len(set(recommended.values()).intersection(unvisited)) == len(
            recommended
        )
        if new_visits := set(test_visits.get(passenger_id, [])).difference(visited):
            hits.append(
                [
                    not new_visits.isdisjoint(codes)
                    for codes in (recommended.values(), unvisited[:5])
                ]
            )
    hit_rate, baseline = np.mean(hits, axis=0)
    assert read_evaluation_metrics(
        spark, f"{output_dir}/recommendations"
    ) == pytest.approx((hit_rate, baseline))
    assert not has_signal or hit_rate > baseline


def test_every_enriched_flight_gets_a_finite_score(spark, data_dir):
    scores = [
        row.score for row in anomalies.flag_unusual_flights(spark, data_dir).collect()
    ]
    assert (
        len(scores)
        == run_duckdb_query(
            data_dir, load_sql_definitions()["flights_enriched"]
        ).num_rows
    )
    assert all(0 <= score < float("inf") for score in scores)


def test_flags_injected_outliers_with_reason(spark, tmp_path):
    """Flight 1 is oversold, 2 has only placeholder birth dates, 3 is long-haul and 4 is empty."""
    sold = {number: 8 + number % 5 for number in range(1, 61)} | {1: 400, 4: 0}
    data_dir = write_tables(
        tmp_path,
        airports=[(i, code, "", "", "", 0.0, 20.0**i) for i, code in enumerate("ABC")],
        aircrafts=[(1, "AC", "One", "Jet")],
        flights=[
            (str(n), "A", "C" if n == 3 else "B", "Andes", "AC", "2020", "01")
            for n in sold
        ],
        passengers=[
            (1, "P", "", "", "5 de marzo de 1990"),
            (2, "F", "", "", "1 de enero de 1900"),
        ],
        tickets=[
            (n * 999 + i, n, "F" if n == 2 else "P")
            for n in sold
            for i in range(sold[n])
        ],
    )
    flagged_df = anomalies.flag_unusual_flights(spark, data_dir).where("unusual")
    expected = [("1", "tickets"), ("2", "age"), ("3", "distance"), ("4", "tickets")]
    assert_same_rows(flagged_df.select("flightNumber", "reasons"), expected)


def test_scores_change_smoothly_with_peer_group_size(spark):
    """Airlines with 2 to 59 flights sell 200 tickets per flight; one large airline sells ~20."""
    sizes_df = spark.range(1, 60).selectExpr("if(id = 1, 9000, id) AS size")
    null_columns = ENRICHED_FLIGHTS_SCHEMA.keys() - {"airline", "passengerCount"}
    flights_df = sizes_df.selectExpr(
        "size", "explode(sequence(1, size)) AS no"
    ).selectExpr(
        "string(size) AS airline",
        "if(size = 9000, 20 + no % 3, 200) AS passengerCount",
        *(f"{ENRICHED_FLIGHTS_SCHEMA[name]}(NULL) AS {name}" for name in null_columns),
    )
    scored_df = anomalies.score_flights(flights_df, 3.5, 20).where("peer_count < 9000")
    scores = [
        score
        for _, score in sorted(
            set(collect_rows(scored_df.select("peer_count", "score")))
        )
    ]
    assert all(
        0.9 < current / previous < 1 for previous, current in zip(scores, scores[1:])
    )
