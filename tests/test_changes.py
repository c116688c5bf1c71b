"""Tests that incremental updates match a full refresh and flat JSON arrays preserve all fields."""

import json
import re
from collections import Counter
from pathlib import Path

import pytest
import yaml

from skyledger import pinned
from skyledger.definitions import load_sql_definitions
from skyledger.plans import changes, listings, publishing
from skyledger.schemas import LISTING_SCHEMAS, SNAPSHOT_SCHEMAS
from skyledger.sinks import snapshots
from skyledger.sources.delivery import PACKED_TABLES
from tests import brute_force
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    add_part_file,
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    stopping_after,
    read_table_rows,
    write_tables,
)

FILE_FEEDS = ("flights", "aircrafts", "passengers", "tickets")
# Synthetic files with extra fields of every type.
NEW_FILES = {
    "flights/2024/07/flight_data.json": r"""[{"flightNumber": null, "age": 3, "ref": 1, "ref": "7",
        "crew": {"z": [1, "s \"x\""], "a": null}, "": true, "note": " [ñ]\n",
        "big": 123456789012345678}]""",
    "passengers/new.yaml": """passengers:
        - {passengerID: '010', code: '0123', since: 2020-02-29, nick: '',
           tags: [a, 1], miles: 2.0}""",
    "tickets/new.csv": "flightNumber,passengerID,seatNumber,fare,ref\n"
    "7400,010,,-0.5,007\n7,,,12,K1\n",
    "elsewhere/flight_data.json": '[{"flightNumber": "1"}]',
}


def build_edge_case_changes() -> list[tuple]:
    """Build changes that add new files, truncate each feed's first file and delete its second."""
    rows = [(path, None, text, False) for path, text in NEW_FILES.items()]
    for feed in FILE_FEEDS:
        (truncated, _, text), (deleted, *_), *_ = generate_edge_case_tables()[
            PACKED_TABLES[feed]
        ]
        rows += [
            (truncated, None, text[: len(text) // 2], False),
            (deleted, None, "", True),
        ]
    return [*rows, ("tickets/never.csv", None, "", True)]


def write_changed_delivery(folder: Path, changed_files: list[tuple]) -> str:
    tables = generate_edge_case_tables()
    airports = [
        (line_no, line.replace("Beta", "Gamma"))
        for line_no, line in tables["airport_lines"][:-2]
    ]
    return write_tables(
        folder, **tables, changed_files=changed_files, later_airport_lines=airports
    )


@pytest.fixture(scope="module", params=["awkward", "sf0.01"])
def deliveries(request, supplied, tmp_path_factory):
    """Return a base delivery with its change set, and the full delivery with those changes applied."""
    if request.param == "awkward":
        data_dir = write_changed_delivery(
            tmp_path_factory.mktemp("changed"), build_edge_case_changes()
        )
    else:
        data_dir = supplied(request.param)
    updated_tables = {"airport_lines": read_table_rows(data_dir, "later_airport_lines")}
    changed_files = collect_rows(
        run_duckdb_query(
            data_dir, "SELECT file_path, file_text, is_deleted FROM changed_files"
        )
    )
    for feed in FILE_FEEDS:
        files = {
            path: text
            for path, _, text in read_table_rows(data_dir, PACKED_TABLES[feed])
        }
        files |= {
            path: None if is_deleted else text
            for path, text, is_deleted in changed_files
        }
        updated_tables[PACKED_TABLES[feed]] = [
            (path, None, text)
            for path, text in files.items()
            if text is not None and path.startswith(f"{feed}/")
        ]
    return data_dir, write_tables(tmp_path_factory.mktemp("later"), **updated_tables)


def expected_enriched_flights(data_dir: str, tmp_dir: Path) -> list[dict]:
    tables_dir = write_tables(tmp_dir, **brute_force.delivery_as_tables(data_dir))
    return run_duckdb_query(
        tables_dir, load_sql_definitions()["flights_enriched"]
    ).to_pylist()


def assert_same_publication(spark, *folders: str) -> None:
    for name in SNAPSHOT_SCHEMAS:
        assert_same_rows(
            *(publishing.open_snapshots(spark, folder).read(name) for folder in folders)
        )
    assert_same_rows(
        *(spark.read.parquet(f"{folder}/quarantine/*") for folder in folders)
    )


def test_incremental_update_matches_full_refresh(spark, deliveries, tmp_path):
    data_dir, updated_dir = deliveries
    flights_df = pinned.apply_delivery_changes(spark, data_dir, f"{tmp_path}/applied")
    assert_same_rows(
        flights_df,
        [
            row.values()
            for row in expected_enriched_flights(updated_dir, tmp_path / "tables")
        ],
    )
    pinned.refresh_snapshots(spark, updated_dir, f"{tmp_path}/whole")
    assert_same_publication(spark, f"{tmp_path}/applied", f"{tmp_path}/whole")


def test_batched_changes_are_idempotent_after_crash(
    spark, tmp_path, output_dir, monkeypatch
):
    rows = build_edge_case_changes()
    pinned.apply_delivery_changes(
        spark, write_changed_delivery(tmp_path / "all", rows), f"{tmp_path}/once"
    )
    pinned.apply_delivery_changes(
        spark, write_changed_delivery(tmp_path / "first", rows[::2]), output_dir
    )
    # The second batch omits the unchanged files and the airports feed.
    add_part_file(tmp_path / "second", "changed_files", rows[1::2])
    with stopping_after(
        monkeypatch, publishing, "write_json", lambda _, path: "/tickets/" in path
    ):
        pinned.apply_delivery_changes(spark, f"{tmp_path}/second", output_dir)
    for _ in range(2):
        pinned.apply_delivery_changes(spark, f"{tmp_path}/second", output_dir)
    assert_same_publication(spark, output_dir, f"{tmp_path}/once")


def test_snapshot_diff_reports_changes_and_writes_rows_for_replay(
    spark, deliveries, tmp_path
):
    def group_by_flight(rows):
        return brute_force.group_by_key(
            ((r["year"], r["month"], r["flightNumber"]), r) for r in rows
        )

    def to_multiset(rows):
        return Counter(tuple(row.values()) for row in rows)

    old, new = (
        group_by_flight(expected_enriched_flights(folder, tmp_path / "tables"))
        for folder in deliveries
    )
    expected, upserted_rows = [], []
    for key in old.keys() | new.keys():
        before, after = old.get(key, []), new.get(key, [])
        if to_multiset(before) != to_multiset(after):
            columns = SNAPSHOT_SCHEMAS["flights"]
            changed_columns = [
                c
                for c in columns
                if {row[c] for row in before} != {row[c] for row in after}
            ]
            change_type = (
                "changed" if before and after else "removed" if before else "added"
            )
            changed_fields = (
                ",".join(changed_columns) if change_type == "changed" else None
            )
            expected.append(
                (*key, change_type, len(before), len(after), changed_fields)
            )
            upserted_rows += [row.values() for row in after]

    assert_same_rows(
        pinned.compare_snapshots(spark, deliveries[0], str(tmp_path)), expected
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/flight_changes/rows"), upserted_rows
    )
    assert changes.compare_publications(spark, *[f"{tmp_path}/after"] * 2).count() == 0


def test_manifest_changes(spark, deliveries):
    def get_seat_assignments(data_dir):
        passenger_ids = {
            r.fields.get("passengerID")
            for r in brute_force.records(data_dir, "passengers")
        }
        sorted_records = sorted(
            brute_force.records(data_dir, "tickets"), key=lambda r: r[1:3]
        )
        tickets = (record.known("tickets") for record in sorted_records)
        return {
            t[:2]: t[2] for t in tickets if None not in t[:2] and t[1] in passenger_ids
        }

    old, new = map(get_seat_assignments, deliveries)
    expected = [(*key, "added", None, new[key]) for key in new.keys() - old.keys()]
    expected += [(*key, "removed", old[key], None) for key in old.keys() - new.keys()]
    reseated_keys = (key for key in old.keys() & new.keys() if old[key] != new[key])
    expected += [(*key, "reseated", old[key], new[key]) for key in reseated_keys]
    assert expected
    assert_same_rows(changes.manifest_changes(spark, deliveries[0]), expected)


def further_fields(data_dir: str, feed: str) -> list[tuple[brute_force.Record, dict]]:
    """Return the records in file order, each with its non-null extra fields as Python values."""
    records = sorted(
        brute_force.records(data_dir, feed), key=lambda record: record[1:3]
    )
    if feed == "tickets":
        columns = brute_force.group_by_key(
            item for r in records for item in r.fields.items() if item[1]
        )
        extra_columns = columns.keys() - LISTING_SCHEMAS[feed].keys()
        numeric_columns = {
            name
            for name in extra_columns
            if re.fullmatch("[-.0-9]*", "".join(columns[name]))
        }
        typed_records = [
            {
                k: json.loads(v) if v and k in numeric_columns else v
                for k, v in record.fields.items()
            }
            for record in records
        ]
    else:
        parse = (
            json.loads
            if feed == "flights"
            else lambda text: yaml.safe_load(text)["passengers"]
        )
        text_by_path = {
            path: text
            for path, _, text in read_table_rows(data_dir, PACKED_TABLES[feed])
        }
        parsed_files = {
            path: parse(text_by_path[path])
            for path in {record.file_path for record in records}
        }
        typed_records = [
            parsed_files[record.file_path][record.position - 1] for record in records
        ]
    return [
        (
            record,
            {
                k: v
                for k, v in values.items()
                if k not in SNAPSHOT_SCHEMAS[feed] and v is not None
            },
        )
        for record, values in zip(records, typed_records)
    ]


def describe_field(name: str, value: object) -> tuple:
    json_types = {
        bool: "boolean",
        int: "number",
        float: "number",
        list: "array",
        dict: "object",
    }
    if type(value) not in json_types:
        return name, "string", str(value)
    return (
        name,
        json_types[type(value)],
        json.dumps(value, separators=(",", ":"), ensure_ascii=False),
    )


def test_flat_arrays_preserve_fields_types_and_order(
    spark, deliveries, output_dir, monkeypatch
):
    data_dir, updated_dir = deliveries
    join_keys = {"aircrafts": "aircraftID", "airports": "airportIATA"}
    match_counts = Counter(
        r.fields.get(join_keys[feed])
        for feed in join_keys
        for r in brute_force.records(updated_dir, feed)
    )
    del match_counts[None]
    expected = []
    for feed in ("flights", "passengers", "tickets"):
        records, id_field = further_fields(updated_dir, feed), "passengerID"
        if feed == "flights":
            id_field = "flightNumber"
            for key in ("aircraftID", "originIATA", "destinationIATA"):
                records = [
                    r
                    for r in records
                    for _ in range(match_counts[r[0].fields.get(key)] or 1)
                ]
            records.sort(
                key=lambda r: (
                    r[0].month,
                    (flight_number := r[0].known(feed)[0]) is None,
                    flight_number,
                )
            )
        for position, (record, values) in enumerate(records, 1):
            rows = [describe_field(*item) for item in values.items()] or [
                (None, None, None)
            ]
            expected += [
                (feed, position, record.fields.get(id_field), *row) for row in rows
            ]

    monkeypatch.setattr(snapshots, "RECORDS_PER_ARRAY", 1000)
    assert_same_rows(
        pinned.exchange_flat_snapshots(spark, data_dir, output_dir), expected
    )
    part_files = sorted(Path(output_dir).glob("flat/snapshots/tickets/a/part-*.json"))
    tickets = [
        ticket for part in part_files for ticket in json.loads(part.read_text("utf-8"))
    ]
    assert (
        len({tuple(ticket) for ticket in tickets}) == 1
        and "file_path" not in tickets[0]
    )
    actual = (
        listings.list_flight_tickets(spark, f"{output_dir}/flat", "7400")
        .toArrow()
        .to_pylist()
    )
    assert (
        actual == [ticket for ticket in tickets if ticket["flightNumber"] == 7400] != []
    )


def test_lookups_read_externally_written_json_arrays(spark, tmp_path):
    # Synthetic test records.
    arrays = {
        "passengers": [
            {"passengerID": "2", "lastName": "Ruiz", "age": 34.0, "tier": "oro"},
            {
                "passengerID": "1",
                "lastName": "Ruiz",
                "age": None,
                "points": 123456789012345678,
            },
        ],
        "tickets": [
            {"flightNumber": 9, "passengerID": 1 + i % 2, "seatNumber": f"{30 - i}A"}
            for i in range(24)
        ],
    }
    (tmp_path / "snapshots").mkdir()
    for name, records in arrays.items():
        (tmp_path / "snapshots" / f"{name}.json").write_text(
            json.dumps(records, indent=1)
        )
    manifest_df = listings.list_flight_passengers(spark, str(tmp_path), "9")
    assert collect_rows(
        manifest_df.select("passengerID", "age", "seatNumber", "tier", "points")
    ) == [
        ("2", 34, "7A", "oro", None),
        ("1", None, "8A", None, 123456789012345678),
    ]
