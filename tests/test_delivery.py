"""Tests for reading raw and packed deliveries, and for the delivery data quality checks."""

from collections import Counter

import pytest

from skyledger.plans import delivery_checks
from skyledger.schemas import RECORD_SCHEMAS
from skyledger.sources.delivery import PACKED_TABLES, open_delivery
from skyledger.sources.entries import filter_loaded
from skyledger.sources.feeds import FEEDS, KEY_FIELDS, read_feed
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_rows,
    settings,
    read_table_rows,
    write_folder_delivery,
    write_tables,
)


@pytest.mark.parametrize("feed", FEEDS)
def test_folder_and_packed_deliveries_yield_same_records(
    spark, awkward_dir, awkward_folder, feed
):
    packed = open_delivery(spark, awkward_dir)
    unpacked = open_delivery(spark, awkward_folder)
    assert_same_rows(
        filter_loaded(read_feed(unpacked, feed)), filter_loaded(read_feed(packed, feed))
    )


def test_large_csv_is_split_across_tasks_and_preserves_line_numbers(spark, tmp_path):
    lines = [
        "seatNumber,flightNumber",
        *(f"1A,{line_no}" for line_no in range(2, 3001)),
    ]
    (tmp_path / "tickets.csv").write_bytes("\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        tickets_df = filter_loaded(
            read_feed(open_delivery(spark, str(tmp_path)), "tickets")
        )
    assert len(tickets_df.inputFiles()) > 8
    assert_same_rows(
        tickets_df.select("position", "flightNumber"), [(n, n) for n in range(2, 3001)]
    )


def test_malformed_json_handling_matches_stdlib_parser(spark, tmp_path):
    """Mutate a synthetic file at every offset: truncate it, or delete or insert one character."""
    text = '[{"flightNumber": 17, "airline": "a\\u00f1", "crew": [true, {"x": "y"}]}, {"z": null}]'
    variants = {
        text[:offset] + suffix
        for offset in range(len(text) + 1)
        for suffix in (
            "",
            text[offset + 1 :],
            *(char + text[offset:] for char in '"\\,:[]{}\n\f0x/'),
        )
    }
    variants |= {f'{text}],"{key}":[[]' for key in ("x", "arrays")} | {
        f"{text},[]",
        f"{text}]}}",
    }
    files = [
        (f"{i}/01/flight_data.json", None, variant)
        for i, variant in enumerate(sorted(variants))
    ]
    data_dir = write_tables(tmp_path, flight_files=files)
    flights_df = filter_loaded(read_feed(open_delivery(spark, data_dir), "flights"))
    records = brute_force.records(data_dir, "flights")
    expected = [(record.file_path, *record.known("flights")) for record in records]
    assert_same_rows(
        flights_df.select("file_path", *RECORD_SCHEMAS["flights"]), expected
    )


def expected_audit(data_dir: str, feed: str) -> tuple:
    rows = read_table_rows(data_dir, PACKED_TABLES[feed])
    records = brute_force.records(data_dir, feed)
    null_key_count = sum(
        record.fields.get(KEY_FIELDS[feed]) is None for record in records
    )
    if feed == "airports":
        rejected_count = sum(text != "" for _, text in rows) - 1 - len(records)
        return feed, 1, 0, 0, len(records), rejected_count, null_key_count
    if feed == "tickets":
        line_count = sum(
            len(list(brute_force.parse_ticket_lines(text))) for *_, text in rows
        )
        return (
            feed,
            len(rows),
            0,
            0,
            len(records),
            line_count - len(records),
            null_key_count,
        )
    suffix = "flight_data.json" if feed == "flights" else ""
    texts = [text for path, _, text in rows if path.endswith(suffix)]
    unreadable_count = sum(brute_force.document(feed, text) is None for text in texts)
    return (
        feed,
        len(rows),
        len(rows) - len(texts),
        unreadable_count,
        len(records),
        0,
        null_key_count,
    )


def test_audit_counts_and_quarantines_rejected_input(spark, data_dir, output_dir):
    expected = [expected_audit(data_dir, feed) for feed in FEEDS]
    assert_same_rows(
        delivery_checks.audit_delivery(spark, data_dir, output_dir), expected
    )
    quarantined = spark.read.parquet(f"{output_dir}/quarantine/*").collect()
    assert Counter(row.feed for row in quarantined) == Counter(
        {e[0]: e[3] + e[5] for e in expected}
    )
    assert all(
        row.reason and row.file_path and row.raw_text is not None for row in quarantined
    )


def test_folder_audit_includes_empty_files(spark, awkward_dir, awkward_folder):
    expected = [expected_audit(awkward_dir, feed) for feed in FEEDS]
    assert_same_rows(delivery_checks.audit_delivery(spark, awkward_folder), expected)


def test_audit_counts_hidden_files_as_ignored(spark, awkward_dir, tmp_path):
    folder = write_folder_delivery(tmp_path, awkward_dir)
    (tmp_path / "flights/2024/02/_late_flight_data.json").write_text(
        '[{"flightNumber": "1"}]'
    )
    feed, file_count, ignored_count, *other_counts = expected_audit(
        awkward_dir, "flights"
    )
    report_df = delivery_checks.audit_delivery(spark, folder).where("feed = 'flights'")
    assert collect_rows(report_df) == [
        (feed, file_count + 1, ignored_count + 1, *other_counts)
    ]


def test_xml_validation_reports_every_file(spark, data_dir):
    expected = []
    for path, _, text in read_table_rows(data_dir, "aircraft_files"):
        rows = brute_force.document("aircrafts", text)
        incomplete_rows = [
            row for row in rows or [] if RECORD_SCHEMAS["aircrafts"].keys() - row.keys()
        ]
        parse_result = (
            (False, None, None)
            if rows is None
            else (True, len(rows), len(incomplete_rows))
        )
        expected.append(
            (path, brute_force.lacks_root(text), *parse_result, rows is None)
        )
    report = collect_rows(delivery_checks.validate_aircraft_xml(spark, data_dir))
    assert_same_rows([(*row[:-1], bool(row[-1])) for row in report], expected)


def test_field_discovery_finds_all_fields(spark, data_dir):
    expected = []
    for feed in ("flights", "aircrafts", "passengers", "tickets"):
        records = brute_force.records(data_dir, feed)
        records_by_field = brute_force.group_by_key(
            (name, r) for r in records for name in r.fields
        )
        expected += [
            (
                feed,
                name,
                len(group),
                len({r.file_path for r in group}),
                group[0].modified_at,
            )
            + (len(group) / len(records),)
            for name, group in records_by_field.items()
        ]
    assert_same_rows(delivery_checks.discover_feed_fields(spark, data_dir), expected)


def test_airport_edition_diff_reports_changed_fields(spark, data_dir):
    def has_changed(before, after):
        if isinstance(before, float) and isinstance(after, float):
            return not abs(before - after) <= 1e-9
        return before != after

    old = {row[1]: row[1:] for row in sorted(read_table_rows(data_dir, "airports"))}
    records = brute_force.records(data_dir, "airports")
    new = {
        record.fields.get("airportIATA"): record.known("airports") for record in records
    }
    flight_counts = Counter(
        code for row in read_table_rows(data_dir, "flights") for code in set(row[1:3])
    )
    expected = []
    for code in (old.keys() | new.keys()) - {None}:
        if code not in old or code not in new:
            expected.append(
                (code, "added" if code in new else "removed", None, flight_counts[code])
            )
            continue
        field_values = zip(RECORD_SCHEMAS["airports"], old[code], new[code])
        if changed_fields := ",".join(
            name for name, *values in field_values if has_changed(*values)
        ):
            expected.append((code, "changed", changed_fields, flight_counts[code]))
    assert_same_rows(delivery_checks.airport_edition_changes(spark, data_dir), expected)
