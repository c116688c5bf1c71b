"""Output tables are complete, and are sorted and partitioned for downstream reads."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.operators import numbering
from skyledger.plans import enrichment, lookups, publishing, quality
from skyledger.schemas import STORED_SCHEMAS
from skyledger.sources.tables import read_tables
from skyledger.workspace import materialize
from tests.support import (
    assert_same_rows,
    final_plan,
    collect_rows,
    settings,
    read_table_rows,
)


@pytest.fixture
def many_parts(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield spark


def read_part_files(table_dir: str, *columns: str) -> list[list[tuple]]:
    """Return one list of rows per part file, ordered by file name."""
    paths = sorted(Path(table_dir).glob("part-*"))
    return [collect_rows(pq.read_table(path, columns=list(columns))) for path in paths]


def test_enriched_flights_overwrite_existing_table_in_lexicographic_order(
    many_parts, awkward_dir, supplied, output_dir
):
    enrichment.flights_enriched(many_parts, supplied("sf0.001"), output_dir)
    enrichment.flights_enriched(many_parts, awkward_dir, output_dir)
    parts = read_part_files(
        f"{output_dir}/flights_enriched", "year", "month", "flightNumber"
    )
    keys = [key for part in parts for key in part]
    assert len(parts) > 1
    assert keys == sorted(keys, key=lambda key: (*key[:2], key[2] is None, key[2]))
    assert set(keys) == {
        (*row[5:7], row[0]) for row in read_table_rows(awkward_dir, "flights")
    }


def test_stored_manifest_lookup_prunes_to_one_bucket(spark, awkward_dir, output_dir):
    written_df = lookups.all_flight_manifests(spark, awkward_dir, output_dir)
    manifest_df = lookups.list_stored_manifest(spark, output_dir, "07400")
    assert (
        collect_rows(manifest_df)
        == sorted(collect_rows(written_df.where("flight_number = 7400")))
        != []
    )
    assert re.search(
        r"PartitionFilters: \[.*\(bucket#\d+ = \d+\)\]", final_plan(manifest_df)
    )


def test_manifests_use_one_join_and_three_ticket_shuffles(
    spark, awkward_dir, monkeypatch
):
    def materialize_spy(df):
        captured_dfs.append(df)
        return materialize(df)

    captured_dfs = []
    tables = read_tables(spark, awkward_dir, "tickets", "passengers")
    monkeypatch.setattr(numbering, "materialize", materialize_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        captured_dfs.append(lookups.build_bucketed_manifests(*tables, 4))
        plans = "".join(map(final_plan, captured_dfs))
    # The fourth shuffle is on the passengers side of the join.
    assert (plans.count("Join"), plans.count("Exchange")) == (1, 4)


def test_union_of_passed_and_failed_flights_equals_input(
    spark, awkward_dir, output_dir
):
    quality.validate_flights(spark, awkward_dir, output_dir)
    passed_df, failed_df = (
        spark.read.parquet(f"{output_dir}/validated_flights/{name}").select(
            *STORED_SCHEMAS["flights"]
        )
        for name in ("passed", "failed")
    )
    assert passed_df.count() > 0
    assert_same_rows(
        passed_df.union(failed_df), read_table_rows(awkward_dir, "flights")
    )


def test_strict_load_raises_on_malformed_xml_and_publishes_nothing(
    spark, awkward_dir, output_dir
):
    with pytest.raises(publishing.MalformedAircraftFilesError, match="4 malformed"):
        publishing.publish_aircrafts(spark, awkward_dir, output_dir, strict=True)
    assert publishing.open_snapshots(spark, output_dir).read("aircrafts") is None
    assert spark.read.parquet(f"{output_dir}/quarantine/aircrafts").count() == 4
