"""Streaming jobs produce the same tables regardless of arrival order, batch size or restarts."""

import os
import random
import time

import pytest

from skyledger.definitions import load_sql_definitions
from skyledger.pinned import refresh_new_flights
from skyledger.plans.publishing import publish_tickets
from skyledger.sinks.tables import BatchTable
from skyledger.streaming.files import stream_ticket_files
from skyledger.streaming.runner import Pace
from tests import brute_force
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    add_part_file,
    assert_same_rows,
    run_duckdb_query,
    get_pinned_job,
    settings,
    stopping_after,
    read_table_rows,
    write_tables,
)

ONE_YEAR_AGO_FILE_TIMES = (time.time() - 365 * 86_400,) * 2
STREAMED_TABLES = {
    "stream_flight_stats": ["tickets"],
    "stream_latest_seats": ["tickets"],
    "stream_dedupe_tickets": ["tickets"],
    "stream_daily_ticket_counts": ["tickets"],
    "stream_match_tickets_flights": ["tickets", "flights"],
    "stream_request_demand": ["flight_requests"],
}


@pytest.fixture
def run_interrupted(spark, tmp_path, output_dir, monkeypatch):
    """Run a job on three shuffled part files, failing it after batch 1 is written but not committed.

    The last part file arrives for the restarted run, with its modification time backdated a year.
    """

    def run(job, streamed_tables):
        input_dir = tmp_path / "inbox"
        tables = generate_edge_case_tables()
        for name, rows in tables.items():
            random.Random(1).shuffle(rows)
            for part in [rows[0::3], rows[1::3]] if name in streamed_tables else [rows]:
                add_part_file(input_dir, name, part)
        trigger_config = Pace(files_per_batch=1)
        with stopping_after(
            monkeypatch, BatchTable, "append", lambda *args: args[-1] == 1
        ):
            job(spark, str(input_dir), output_dir, pace=trigger_config)
        for name in streamed_tables:
            os.utime(
                add_part_file(input_dir, name, tables[name][2::3]),
                ONE_YEAR_AGO_FILE_TIMES,
            )
        return job(spark, str(input_dir), output_dir, pace=trigger_config)

    return run


def load_log(data_dir: str) -> list[tuple]:
    log_rows = []
    for path, _, text in read_table_rows(data_dir, "ticket_files"):
        records = [record for _, record in brute_force.parse_ticket_lines(text)]
        flight_numbers = [
            record.get("flightNumber") for record in records if record is not None
        ]
        distinct_count = len(set(flight_numbers) - {None})
        log_rows.append(
            (
                path,
                len(flight_numbers),
                records.count(None),
                distinct_count,
                flight_numbers.count(None),
            )
        )
    return log_rows


def get_expected_enriched_flights(data_dir: str, tmp_dir):
    tables_dir = write_tables(
        tmp_dir / "tables", **brute_force.delivery_as_tables(data_dir)
    )
    return run_duckdb_query(tables_dir, load_sql_definitions()["flights_enriched"])


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_row_stream_resumes_without_data_loss_or_duplicates(
    awkward_dir, run_interrupted, name
):
    result_df = run_interrupted(get_pinned_job(name), STREAMED_TABLES[name])
    assert_same_rows(
        result_df, run_duckdb_query(awkward_dir, load_sql_definitions()[name])
    )


def test_flight_files_are_enriched_exactly_once(awkward_dir, run_interrupted, tmp_path):
    result_df = run_interrupted(refresh_new_flights, ["flight_files"])
    assert_same_rows(
        result_df, get_expected_enriched_flights(awkward_dir, tmp_path), tolerance=0
    )


def test_ticket_files_are_loaded_exactly_once(
    spark, awkward_dir, run_interrupted, output_dir
):
    expected = load_log(awkward_dir)
    assert_same_rows(run_interrupted(stream_ticket_files, ["ticket_files"]), expected)
    for table, count_index in (("tickets", 1), ("quarantine", 2)):
        stored_df = spark.read.parquet(f"{output_dir}/ticket_files/{table}")
        assert stored_df.count() == sum(row[count_index] for row in expected)


def test_file_streams_match_reference_on_supplied_dataset(spark, supplied, tmp_path):
    data_dir = supplied("sf0.01")
    assert_same_rows(stream_ticket_files(spark, data_dir), load_log(data_dir))
    assert_same_rows(
        refresh_new_flights(spark, data_dir),
        get_expected_enriched_flights(data_dir, tmp_path),
    )


def test_file_streams_read_raw_files_from_directory(
    spark, awkward_dir, awkward_folder, tmp_path
):
    flights_df = refresh_new_flights(spark, awkward_folder)
    assert_same_rows(flights_df, get_expected_enriched_flights(awkward_dir, tmp_path))
    assert_same_rows(stream_ticket_files(spark, awkward_folder), load_log(awkward_dir))


def test_ticket_stream_matches_batch_load_of_same_directory(
    spark, tmp_path, output_dir
):
    # Synthetic files: one with a byte order mark, and a late one with special characters in its name.
    (tmp_path / "tickets").mkdir()
    lines = "".join(f"{i},1A\n" for i in range(3000))
    (tmp_path / "tickets.csv").write_text(
        f"flightNumber,seatNumber\n{lines}", "utf-8-sig"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        stream_ticket_files(spark, str(tmp_path), output_dir)
    assert len(list(tmp_path.glob("output/ticket_files/tickets/batch_id=0/part-*"))) > 4
    late_file = tmp_path / "tickets" / "[late] {1,2}*%20.csv"
    late_file.write_text("flightNumber\n2\n")
    os.utime(late_file, ONE_YEAR_AGO_FILE_TIMES)

    log_df = stream_ticket_files(spark, str(tmp_path), output_dir)
    assert_same_rows(
        log_df,
        [("tickets.csv", 3000, 0, 3000, 0), (f"tickets/{late_file.name}", 1, 0, 1, 0)],
    )
    published_df = publish_tickets(spark, str(tmp_path))
    streamed_df = spark.read.parquet(f"{output_dir}/ticket_files/tickets")
    assert_same_rows(streamed_df.select(*published_df.columns), published_df)


def test_stream_leaves_session_config_unchanged(spark, awkward_dir):
    original_conf = spark.conf.getAll
    get_pinned_job("stream_latest_seats")(spark, awkward_dir)
    assert spark.conf.getAll == original_conf
