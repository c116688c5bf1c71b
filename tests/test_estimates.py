"""Tests that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from skyledger.definitions import with_shared_ctes
from skyledger.plans import estimates
from tests.brute_force import group_by_key
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    read_table_rows,
)

TRAVELLERS_SQL = """
    SELECT DISTINCT airline, flight_year, passenger_id
    FROM flights JOIN tickets ON flights.flight_number = tickets.flight_number::VARCHAR
    WHERE airline IS NOT NULL AND passenger_id IS NOT NULL
"""


def test_approx_distinct_passengers_per_year_and_overall(spark, data_dir):
    travellers = collect_rows(run_duckdb_query(data_dir, TRAVELLERS_SQL))
    groups = group_by_key(
        ((airline, y), passenger_id)
        for airline, year, passenger_id in travellers
        for y in (year, None)
    )
    rows = collect_rows(estimates.approx_distinct_passengers(spark, data_dir))
    exact_counts = {
        key: len(set(passenger_ids)) for key, passenger_ids in groups.items()
    }
    assert len(rows) == len(exact_counts)
    assert {row[:2]: row[2] for row in rows} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_approx_passenger_overlap_for_all_airline_pairs(spark, data_dir):
    ids_by_airline = group_by_key(
        (airline, passenger_id)
        for airline, _, passenger_id in collect_rows(
            run_duckdb_query(data_dir, TRAVELLERS_SQL)
        )
    )
    rows = sorted(collect_rows(estimates.approx_airline_overlap(spark, data_dir)))
    assert [row[:2] for row in rows] == list(combinations(sorted(ids_by_airline), 2))
    for airline_a, airline_b, intersection_size, union_size in rows:
        a = set(ids_by_airline[airline_a])
        b = set(ids_by_airline[airline_b])
        assert 0 <= intersection_size <= union_size
        tolerance = max(2, 0.04 * len(a | b))
        assert (intersection_size, union_size) == pytest.approx(
            (len(a & b), len(a | b)), abs=tolerance
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    """Flight 0 has passenger IDs 0 to 299,999; flight 1 has 200,000 to 499,999."""
    tickets_df = spark.range(600_000).selectExpr(
        "id DIV 300000 AS flight_number",
        "string(id - 100000 * flight_number) AS passenger_id",
    )
    flights_df = spark.createDataFrame(
        [("0", "A", "2020", "01"), ("1", "B", "2020", "01")],
        ["flight_number", "airline", "flight_year", "flight_month"],
    )
    overlap = estimates.estimate_shared_passengers(tickets_df, flights_df).first()
    assert overlap[2:] == pytest.approx((100_000, 500_000), abs=0.04 * 500_000)
    sketches_df = estimates.build_monthly_passenger_sketches(tickets_df, flights_df)
    assert all(len(row.sketch) < 20_000 for row in sketches_df.collect())
    counts = [
        row.passenger_estimate
        for row in estimates.estimate_distinct_passengers(sketches_df).collect()
    ]
    assert counts == pytest.approx([300_000] * 4, rel=0.05)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    sql = """SELECT airline, unnest(['distance', 'tickets']), unnest([distance, sold])
             FROM described_flights WHERE airline IS NOT NULL"""

    def nan_last_key(value):
        return (1, 0) if value != value else (0, value)

    measurements = collect_rows(run_duckdb_query(data_dir, with_shared_ctes(sql)))
    groups = group_by_key(
        (row[:2], nan_last_key(row[2])) for row in measurements if row[2] is not None
    )
    rows = collect_rows(estimates.approx_flight_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], [(*g, p) for g in groups for p in (50, 90, 99)]
    )
    for airline, measure, percentile, count, estimate in rows:
        values = sorted(groups[airline, measure])
        left, right = (
            search(values, nan_last_key(estimate))
            for search in (bisect_left, bisect_right)
        )
        tolerance = 0.005 * count + 1
        assert count == len(values) and left < right
        assert left + 1 - tolerance <= count * percentile / 100 <= right + tolerance


@pytest.mark.parametrize("share", [0.001, 0.05])
def test_finds_heavy_hitters_with_exact_counts(spark, data_dir, share):
    expected = []
    for column, index in (("flight_number", 1), ("passenger_id", 2)):
        values = [
            row[index]
            for row in read_table_rows(data_dir, "tickets")
            if row[index] is not None
        ]
        expected += [
            (column, str(value), count, len(values))
            for value, count in Counter(values).items()
            if count >= share * len(values)
        ]
    assert_same_rows(estimates.approx_heavy_keys(spark, data_dir, share), expected)
