"""Tests that large publications are compressed without changing their JSON records or order."""

import gzip
from pathlib import Path

from skyledger import pinned
from skyledger.plans import listings, publishing
from skyledger.schemas import SNAPSHOT_SCHEMAS
from skyledger.sinks import snapshots
from tests.support import assert_same_rows, collect_rows, settings


def test_large_publication_is_gzipped_unless_compression_is_disabled(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def read_part_files(folder: str, name: str) -> list[bytes]:
        return [
            part.read_bytes()
            for part in Path(folder).glob(f"snapshots/{name}/a/part-*")
        ]

    def list_flight_keys(folder: str) -> list[tuple]:
        file_ordered_df = listings.list_flights(spark, folder, further_fields=True)
        return collect_rows(file_ordered_df.select("year", "month", "flightNumber"))

    monkeypatch.setattr(publishing, "_PLAIN_ENTRY_BYTES", 1000)
    monkeypatch.setattr(snapshots, "_RECORDS_PER_COMPRESSED_FILE", 50)
    plain_dir = f"{tmp_path}/plain"
    gzip_dir = f"{tmp_path}/zipped"
    with settings(spark, {publishing.COMPRESSION_SETTING: "none"}):
        expected = pinned.refresh_snapshots(spark, awkward_dir, plain_dir)
    assert_same_rows(pinned.refresh_snapshots(spark, awkward_dir, gzip_dir), expected)
    assert list_flight_keys(gzip_dir) == list_flight_keys(plain_dir)
    for name in SNAPSHOT_SCHEMAS:
        lines = b"".join(
            map(gzip.decompress, read_part_files(gzip_dir, name))
        ).splitlines()
        assert (
            sorted(lines)
            == sorted(b"".join(read_part_files(plain_dir, name)).splitlines())
            != []
        )
