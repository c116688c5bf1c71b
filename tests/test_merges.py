"""Tests for merging deliveries, including reruns, interrupted runs and late-arriving data."""

import shutil
from collections import Counter
from datetime import datetime
from itertools import groupby
from pathlib import Path

import pytest

from skyledger import filesystem, pinned
from skyledger.definitions import load_sql_definitions
from skyledger.plans import merges
from skyledger.sinks.tables import BatchTable
from tests import brute_force
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    FILE_TABLES,
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    stopping_after,
    read_table_rows,
    write_tables,
)


def merged_flights(data_dir: str) -> list[tuple]:
    stored = [(*row[5:7], *row[:5]) for row in read_table_rows(data_dir, "flights")]
    delivered = [
        (*r.month, *r.known("flights"))
        for r in brute_force.records(data_dir, "flights")
    ]
    latest_by_key = {row[:3]: row for row in delivered if row[2] is not None}
    stored_keys = {row[:3] for row in stored}
    return [(*row, "kept") for row in stored if row[:3] not in latest_by_key] + [
        (*row, "replaced" if key in stored_keys else "inserted")
        for key, row in latest_by_key.items()
    ]


def merged_passengers(data_dir: str) -> list[tuple]:
    stored = {
        row[1]: row[1:] for row in sorted(read_table_rows(data_dir, "passengers"))
    }
    merged = {key: (*row, "kept") for key, row in stored.items()}
    for record in brute_force.records(data_dir, "passengers"):
        row = record.known("passengers")
        action = {None: "inserted", row: "unchanged"}.get(stored.get(row[0]), "updated")
        merged[row[0]] = (*row, action)
    return [row for key, row in merged.items() if key is not None]


def aircraft_history(data_dir: str) -> list[tuple]:
    stored = {row[1]: row[1:] for row in sorted(read_table_rows(data_dir, "aircrafts"))}
    observations = [(row, None) for row in stored.values()]
    for record in brute_force.records(data_dir, "aircrafts"):
        observations.append((record.known("aircrafts"), record.modified_at))
    history = []
    for aircraft_id, timeline in brute_force.group_by_key(
        (obs[0][0], obs) for obs in observations
    ).items():
        versions = [next(run) for _, run in groupby(timeline, key=lambda obs: obs[0])]
        end_times = [start for _, start in versions[1:]] + [None]
        history += [
            (aircraft_id, version, *row[1:], start, end, version == len(versions))
            for version, ((row, start), end) in enumerate(zip(versions, end_times), 1)
        ]
    return [row for row in history if row[0] is not None]


def expected_ticket_statistics(data_dir: str, scratch_dir: Path) -> list[tuple]:
    delivered = brute_force.delivery_as_tables(data_dir)["tickets"]
    combined_dir = write_tables(
        scratch_dir,
        tickets=read_table_rows(data_dir, "tickets") + delivered,
        passengers=read_table_rows(data_dir, "passengers"),
    )
    added_counts = Counter(ticket[1] for ticket in delivered)
    recomputed = collect_rows(
        run_duckdb_query(combined_dir, load_sql_definitions()["flight_number_stats"])
    )
    return [
        (number, count, added_counts[number], age)
        for number, count, *_, age in recomputed
    ]


def test_unions_stored_and_delivered_flights_by_name(spark, data_dir):
    expected = [
        ("stored", *row, None) for row in read_table_rows(data_dir, "flights")
    ] + [
        (
            "delivered",
            *record.known("flights"),
            *record.month,
            None,
            record.fields.get("gate"),
        )
        for record in brute_force.records(data_dir, "flights")
    ]
    assert_same_rows(merges.union_flight_sources(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (merges.upsert_flights, merged_flights),
        (merges.upsert_passengers, merged_passengers),
        (merges.merge_aircraft_history, aircraft_history),
    ],
)
def test_merge_is_correct_and_idempotent(spark, data_dir, output_dir, job, expected):
    for _ in range(2):
        assert_same_rows(job(spark, data_dir, output_dir), expected(data_dir))


def test_ticket_append_is_idempotent(spark, data_dir, output_dir, tmp_path):
    expected = expected_ticket_statistics(data_dir, tmp_path / "together")
    for _ in range(2):
        assert_same_rows(
            pinned.append_tickets_update_stats(spark, data_dir, output_dir), expected
        )
    appended_df = spark.read.parquet(f"{output_dir}/appended_tickets/tickets")
    assert appended_df.count() == len(brute_force.records(data_dir, "tickets"))


@pytest.mark.parametrize(
    ("job", "last_written"),
    [
        (pinned.append_tickets_update_stats, "load_log"),
        (merges.merge_aircraft_history, "observations"),
    ],
)
def test_interrupted_two_batch_load_matches_single_batch_load(
    spark, awkward_dir, output_dir, tmp_path, monkeypatch, job, last_written
):
    """The newer files are loaded first, so the second batch contains late-arriving data."""
    tables = generate_edge_case_tables()
    newer_files = {
        name: [f for f in tables[name] if f[1] > datetime(2024, 2, 2)]
        for name in FILE_TABLES
    }
    job(spark, write_tables(tmp_path / "first", **tables | newer_files), output_dir)
    with stopping_after(
        monkeypatch,
        BatchTable,
        "append",
        lambda table, *_: table.path.endswith(last_written),
    ):
        job(spark, awkward_dir, output_dir)
    assert_same_rows(job(spark, awkward_dir, output_dir), job(spark, awkward_dir))


def test_flight_upsert_skips_unaffected_partitions_and_recovers_lost_partition(
    spark, awkward_dir, output_dir, monkeypatch
):
    def get_2022_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in table_path.glob("flight_year=2022/*/*")
        }

    table_path = Path(output_dir, "merged_flights/flights")
    with stopping_after(monkeypatch, filesystem, "write_marker"):
        merges.upsert_flights(spark, awkward_dir, output_dir)
    # Simulate a crash after the old partition is deleted but before the new one is in place.
    shutil.rmtree(table_path / "flight_year=2021/flight_month=01")
    mtimes_before = get_2022_file_mtimes()
    merged_df = merges.upsert_flights(spark, awkward_dir, output_dir)
    assert_same_rows(merged_df, merged_flights(awkward_dir))
    assert mtimes_before and get_2022_file_mtimes() == mtimes_before
    rejected_df = spark.read.parquet(f"{output_dir}/merged_flights/quarantine/flights")
    assert rejected_df.where("reason = 'no flightNumber'").count() == 2


def test_ticket_files_with_same_name_are_deduplicated_by_content(
    spark, tmp_path, output_dir
):
    counts = []
    for i, lines in enumerate(["1\n1\n", "1\n1\n", "1\n2\n2\n", "1\n2\n2\n", "1\n1\n"]):
        files = [("tickets.csv", None, f"flightNumber\n{lines}")]
        data_dir = write_tables(tmp_path / f"delivery-{i}", ticket_files=files)
        stats_df = merges.append_tickets_update_stats(spark, data_dir, output_dir)
        counts.append(dict(stats_df.select("flight_number", "ticket_count").collect()))
    assert counts == [{1: 2}] * 2 + [{1: 3, 2: 2}] * 3
