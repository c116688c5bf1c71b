"""Tests that raw files are published as snapshots and read back complete and in order."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from skyledger import pinned
from skyledger.definitions import load_sql_definitions
from skyledger.plans import listings, publishing
from skyledger.sinks import snapshots
from skyledger.sources import feeds
from tests import brute_force
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    final_plan,
    get_pinned_job,
    collect_rows,
    settings,
    stopping_after,
    read_table_rows,
    write_tables,
)


def read_lines(directory: Path) -> list[str]:
    text = "".join(part.read_text("utf-8") for part in sorted(directory.glob("part-*")))
    return text.split("\n")[:-1]


def read_published_records(output_dir: str, name: str) -> list[dict]:
    root = Path(output_dir, "snapshots")
    snapshot_dir = json.loads((root / "current.json").read_text())[name]
    return [json.loads(line) for line in read_lines(root / snapshot_dir)]


def test_loads_flight_files_with_month_from_directory_path(spark, data_dir, output_dir):
    expected = [
        (record.file_path, record.position, *record.known("flights"), *record.month)
        for record in brute_force.records(data_dir, "flights")
    ]
    assert_same_rows(
        publishing.load_flight_files(spark, data_dir, output_dir), expected
    )
    assert Path(output_dir, "delivered_flights/year=2024/month=02").is_dir()


def test_airports_are_repaired_typed_and_rounded(spark, data_dir):
    def round_if_float(value):
        return round(value, 10) if isinstance(value, float) else value

    expected = [
        (record.position, *map(round_if_float, record.known("airports")))
        for record in brute_force.records(data_dir, "airports")
    ]
    assert_same_rows(
        publishing.publish_airports(spark, data_dir), expected, tolerance=0
    )


@pytest.mark.parametrize("feed", ["aircrafts", "tickets"])
def test_records_are_published_with_file_path_and_position(spark, data_dir, feed):
    records = brute_force.records(data_dir, feed)
    expected = [
        (record.file_path, record.position, *record.known(feed)) for record in records
    ]
    assert_same_rows(getattr(publishing, f"publish_{feed}")(spark, data_dir), expected)


def test_passengers_are_published_with_age_and_extra_fields(
    spark, data_dir, output_dir
):
    records = brute_force.records(data_dir, "passengers")
    ages = [
        brute_force.age(brute_force.birth_date(r.fields.get("birthDate")))
        for r in records
    ]
    expected = [(*r[1:3], *r.known("passengers"), age) for r, age in zip(records, ages)]
    assert_same_rows(pinned.publish_passengers(spark, data_dir, output_dir), expected)
    assert_same_rows(
        [(r["remarks"],) for r in read_published_records(output_dir, "passengers")],
        [(record.fields.get("remarks"),) for record in records],
    )


def test_csv_repair_preserves_line_order_and_quarantines_malformed_lines(
    spark, data_dir, output_dir
):
    lines = dict(read_table_rows(data_dir, "airport_lines"))
    report = sorted(
        collect_rows(publishing.repair_airports_csv(spark, data_dir, output_dir))
    )
    assert [row[0] for row in report] == sorted(lines)
    statuses = {
        0: "blank",
        **dict.fromkeys(range(1, 6), "short"),
        6: "ok",
        7: "repaired",
    }
    for line_no, field_count, status, clean_line in report:
        fields = brute_force.parse_csv_line(lines[line_no])
        assert status == statuses.get(field_count, "malformed")
        if fields is None:
            assert (field_count, clean_line) == (None, None)
        else:
            assert field_count == len(fields)
            assert clean_line == brute_force.format_csv_line(
                brute_force.repair_airport_fields(lines[line_no])
            )
    valid_lines = [
        clean_line for *_, status, clean_line in report if status != "malformed"
    ]
    assert read_lines(Path(output_dir, "clean_airports")) == valid_lines
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine/airports").select(
            "position", "raw_text"
        ),
        [
            (line_no, lines[line_no])
            for line_no, _, status, _ in report
            if status == "malformed"
        ],
    )


def test_unquoted_comma_can_be_assigned_to_name_field(spark, awkward_dir):
    report_df = publishing.repair_airports_csv(spark, awkward_dir, split_field="name")
    repaired_line = report_df.where("line_no = 4").first().clean_line
    assert repaired_line == 'NAN,"Beta Airport, North",Beta,Bland,3.0,4.0'


def test_refresh_publishes_enriched_flights_in_order(
    spark, data_dir, output_dir, tmp_path
):
    tables_dir = write_tables(
        tmp_path / "tables", **brute_force.delivery_as_tables(data_dir)
    )
    expected = run_duckdb_query(tables_dir, load_sql_definitions()["flights_enriched"])
    assert_same_rows(pinned.refresh_snapshots(spark, data_dir, output_dir), expected)
    flights = read_published_records(output_dir, "flights")
    assert all(list(flight) == expected.column_names for flight in flights)
    sort_keys = [
        (f["year"], f["month"], f["flightNumber"] is None, f["flightNumber"])
        for f in flights
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.fixture
def inbox(tmp_path):
    """Create a synthetic delivery: one file per feed, with flights in a year/month directory."""
    files = {
        "flights/2015/01/flight_data.json": """[
            {"flightNumber": "99", "originIATA": "AAA", "destinationIATA": "BBB",
             "aircraftID": "A", "gate": "07", "name": "hidden by a known field"},
            {"flightNumber": "100", "originIATA": "AAA", "destinationIATA": "ZZZ"}]""",
        "airports.csv": "airportIATA,name,city,country,lat,lon\r\n"
        "BBB,Beta Airport, North,Beta,Bland,3.0,4.0\r\n\r\nAAA,Alpha Airport,Alpha,Aland,0,0\r\n",
        "aircrafts.xml": "<row><aircraftID>A</aircraftID><name>One</name><aircraftType/></row>",
        "passengers.yaml": """passengers:
            - {passengerID: 1, lastName: Álvarez, birthDate: 15 de junio de 1990, tier: oro}
            - {passengerID: 2, lastName: de Paz, birthDate: 16 de junio de 1996}
            - {passengerID: 3, lastName: Zapata, birthDate: 31 de febrero de 1990}""",
        "tickets.csv": "flightNumber,passengerID,seatNumber,meal\n"
        "99,3,9C,\n99,2,2B,vegan\n99,1,1A,\n99,3,,\n99,4,4D,\n",
    }
    for name, text in files.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_bytes(text.encode())
    return tmp_path / "inbox"


def test_listings_return_complete_records_in_published_order(spark, inbox, output_dir):
    with pytest.raises(FileNotFoundError):
        listings.list_flights(spark, output_dir)
    original_contents = {path: path.read_bytes() for path in inbox.rglob("*.*")}
    pinned.refresh_snapshots(spark, str(inbox), output_dir)
    assert {path: path.read_bytes() for path in inbox.rglob("*.*")} == original_contents

    flights_df = listings.list_flights(spark, output_dir)
    metrics_df = flights_df.select(
        "flightNumber", "month", "age", "passengerCount", "distance"
    )
    assert collect_rows(metrics_df) == [
        ("100", "01", None, None, None),
        ("99", "01", 30, 5, 5.0),
    ]
    assert collect_rows(listings.list_airports(spark, output_dir)) == [
        ("BBB", "Beta Airport", " North,Beta", "Bland", 3.0, 4.0),
        ("AAA", "Alpha Airport", "Alpha", "Aland", 0.0, 0.0),
    ]
    assert collect_rows(listings.list_aircrafts(spark, output_dir)) == [
        ("A", "One", None)
    ]
    assert [p.age for p in listings.list_passengers(spark, output_dir).collect()] == [
        34,
        27,
        None,
    ]
    tickets = listings.list_flight_tickets(spark, output_dir, "099").collect()
    assert [ticket.seatNumber for ticket in tickets] == ["9C", "2B", "1A", None, "4D"]
    assert [ticket.meal for ticket in tickets] == [None, "vegan", None, None, None]
    manifest = listings.list_flight_passengers(spark, output_dir, "99").collect()
    assert [(p.lastName, p.seatNumber, p.tier) for p in manifest] == [
        ("Zapata", None, None),
        ("de Paz", "2B", None),
        ("Álvarez", "1A", "oro"),
    ]


def test_lookups_push_down_flight_number_filter_to_parquet(spark, inbox, output_dir):
    pinned.refresh_snapshots(spark, str(inbox), output_dir)
    for lookup in (listings.list_flight_tickets, listings.list_flight_passengers):
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            plan = final_plan(lookup(spark, output_dir, "99"))
        assert "EqualTo(flightNumber,99)" in plan
        assert plan.count("FileScan") == plan.count("FileScan parquet")
        assert (
            lookup(spark, output_dir, "1").dtypes
            == lookup(spark, output_dir, "99").dtypes
        )


def test_flight_listing_includes_extra_fields_when_requested(spark, inbox, output_dir):
    base_columns = publishing.refresh_snapshots(
        spark, str(inbox), output_dir, further_fields=True
    ).columns
    flights_df = listings.list_flights(spark, output_dir, further_fields=True)
    assert len(base_columns) == 22 and flights_df.columns == [*base_columns, "gate"]
    assert collect_rows(flights_df.select("name", "gate")) == [
        (None, None),
        ("Beta Airport", "07"),
    ]


@pytest.mark.parametrize(
    "job", ["refresh_snapshots", "refresh_new_flights", "stream_ticket_files"]
)
def test_each_ticket_line_is_parsed_once(spark, inbox, monkeypatch, job):
    parse_count = spark.sparkContext.accumulator(0)
    original_parse = feeds.parse_tickets
    counting_col = udf(lambda line: parse_count.add(1) or line).asNondeterministic()(
        "line_text"
    )
    monkeypatch.setattr(
        feeds,
        "parse_tickets",
        lambda lines: original_parse(lines.withColumn("line_text", counting_col)),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        get_pinned_job(job)(spark, str(inbox))
    assert parse_count.value == 6


def test_failed_refresh_preserves_snapshots_and_rerun_replaces_them(
    spark, inbox, output_dir, monkeypatch
):
    def read_current_snapshots():
        return {
            name: read_published_records(output_dir, name)
            for name in snapshots.SNAPSHOT_SCHEMAS
        }

    pinned.refresh_snapshots(spark, str(inbox), output_dir)
    old = read_current_snapshots()
    (inbox / "tickets.csv").write_text("flightNumber,passengerID\n100,2\n")
    (inbox / "aircrafts.xml").write_text("<row><aircraftID>A</aircraft></row>")

    with pytest.raises(publishing.MalformedAircraftFilesError, match="aircrafts.xml"):
        publishing.refresh_snapshots(spark, str(inbox), output_dir, strict=True)
    with stopping_after(
        monkeypatch, publishing, "write_json", lambda _, path: "/flights/" in path
    ):
        pinned.refresh_snapshots(spark, str(inbox), output_dir)
    assert read_current_snapshots() == old

    publishing.refresh_snapshots(spark, str(inbox), output_dir, as_of=date(2024, 6, 16))
    new = read_current_snapshots()
    assert [(f["flightNumber"], f["age"]) for f in new["flights"]] == [
        ("100", 28),
        ("99", None),
    ]
    assert (new["aircrafts"], len(new["tickets"]), new["airports"]) == (
        [],
        1,
        old["airports"],
    )


def test_missing_feed_raises_instead_of_publishing_empty_snapshot(
    spark, inbox, output_dir
):
    with pytest.raises(FileNotFoundError, match="tickets.csv"):
        publishing.publish_tickets(spark, str(inbox / "flights"), output_dir)
