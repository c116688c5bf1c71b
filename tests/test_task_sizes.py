"""Task size stays bounded as ticket volume grows, regardless of the session's shuffle partitions."""

import re
from pathlib import Path

import pytest

from skyledger import pinned
from skyledger.definitions import load_sql_definitions
from skyledger.operators import joins
from skyledger.plans import traffic, travel
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    final_plan,
    settings,
    write_tables,
)

TICKETS, TASKS = 12_000, 24


@pytest.fixture
def crowded_dir(spark, tmp_path, monkeypatch):
    """Write a skewed dataset with enough tickets for TASKS tasks.

    A third of the tickets share one flight and passenger; some have a null flight number or passenger.
    """
    tickets = [
        (
            (i, i % 211 or None, f"p{i % 499}" if i % 50 else None, f"{i % 30}A")
            if i % 3
            else (i, 7, "p7", f"{i % 29}B")
        )
        for i in range(TICKETS)
    ]
    flights = [
        (
            str(i % 200),
            f"A{i % 3}",
            f"A{i % 7}",
            [None, "X", "Y"][i % 3],
            None,
            "2020",
            "01",
        )
        for i in range(300)
    ]
    airports = [(i, f"A{i}", None, None, f"C{i % 4}", i / 2, i / 4) for i in range(6)]
    passengers = [(i, f"p{i % 450}", None, f"N{i % 97}") for i in range(500)]
    monkeypatch.setattr(joins, "ROWS_PER_TASK", TICKETS // TASKS)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield write_tables(
            tmp_path,
            tickets=tickets,
            flights=flights,
            airports=airports,
            passengers=passengers,
        )


def get_min_shuffle_partitions(df, key: str) -> int:
    """Return the smallest partition count among the shuffles that hash-partition on `key`."""
    partition_counts = re.findall(
        rf"Exchange hashpartitioning\(.*{key}#.*, (\d+)\), ", final_plan(df)
    )
    return min(map(int, partition_counts))


def test_country_flows_counts_passengers_with_bounded_task_size(spark, crowded_dir):
    flows_df = traffic.country_flows(spark, crowded_dir)
    assert get_min_shuffle_partitions(flows_df, "element") >= TASKS
    assert_same_rows(
        flows_df, run_duckdb_query(crowded_dir, load_sql_definitions()["country_flows"])
    )


def test_travel_totals_are_aggregated_with_bounded_task_size(spark, crowded_dir):
    totals_df = travel.passenger_travel_totals(spark, crowded_dir)
    assert get_min_shuffle_partitions(totals_df, "passenger_id") >= TASKS
    assert_same_rows(
        totals_df,
        run_duckdb_query(
            crowded_dir, load_sql_definitions()["passenger_travel_totals"]
        ),
    )


def test_manifests_are_sorted_with_bounded_bucket_size(spark, crowded_dir, output_dir):
    manifests_df = pinned.all_flight_manifests(spark, crowded_dir, output_dir)
    assert len(list(Path(output_dir).glob("flight_manifests/bucket=*"))) >= TASKS
    assert_same_rows(
        manifests_df,
        run_duckdb_query(crowded_dir, load_sql_definitions()["all_flight_manifests"]),
    )
