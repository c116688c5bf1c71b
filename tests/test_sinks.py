"""Snapshots and tables round-trip their data and tolerate retried and incomplete writes."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import input_file_name

from skyledger.plans.exports import publish_whole_records
from skyledger.schemas import to_ddl
from skyledger.sinks.snapshots import SnapshotStore
from skyledger.sinks.tables import BatchTable, KeyedTable, replace_table
from tests import brute_force
from tests.support import assert_same_rows, final_plan, collect_rows

SCHEMA = {"text": "string", "number": "double", "at": "timestamp_ntz"}


def test_snapshot_round_trips_values(spark, output_dir):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (' 007\n"ñ😀\\', float("nan"), timestamp),
        ("", float("inf"), None),
        (None, None, None),
    ]
    snapshots = SnapshotStore(spark, output_dir)
    input_df = spark.createDataFrame(
        [*rows, ("x", 32.8972330555556, timestamp)], to_ddl(SCHEMA)
    )
    snapshots.publish({"things": input_df})
    assert_same_rows(
        snapshots.read("things", SCHEMA), [*rows, ("x", 32.8972330556, timestamp)], 0
    )


def test_read_distinguishes_missing_and_empty_snapshots(spark, output_dir):
    snapshots = SnapshotStore(spark, output_dir)
    snapshots.publish({"full": spark.range(3), "emptied": spark.range(3)})
    snapshots.publish({"emptied": spark.range(0)})
    assert snapshots.read("absent", SCHEMA) is None
    assert [snapshots.read(name, SCHEMA).count() for name in ("emptied", "full")] == [
        0,
        3,
    ]


@pytest.mark.parametrize(
    "layout",
    [
        json.dumps,
        lambda records: "\n " + json.dumps(records, indent=2),
        lambda records: "\n".join(map(json.dumps, records)),
    ],
)
def test_reads_external_snapshots_as_json_array_or_json_lines(spark, tmp_path, layout):
    (tmp_path / "things.json").write_text(
        layout([{"text": "ñ", "number": 1}, {"number": None}])
    )
    snapshot_df = SnapshotStore(spark, str(tmp_path)).read("things", SCHEMA)
    assert collect_rows(snapshot_df) == [("ñ", 1.0, None), (None, None, None)]


def test_snapshot_json_layout_is_detected_per_file(spark, tmp_path):
    (tmp_path / "things.json").mkdir()
    (tmp_path / "things.json/1.json").write_text('[\n{"text": "a"},\n{"text": "b"}\n]')
    (tmp_path / "things.json/2.json").write_text('{"text": "c"}\n\n{"text": "d"}\n')
    snapshots = SnapshotStore(spark, str(tmp_path))
    snapshot_df = snapshots.read_whole("things", SCHEMA).orderBy("place")
    assert [row.text for row in snapshot_df.collect()] == list("abcd")
    # Deliberately truncated JSON.
    (tmp_path / "things.json/3.json").write_text('[{"text": "e"}, {"te')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        snapshots.read("things", SCHEMA).collect()


def test_publish_whole_records_preserves_all_fields(spark, data_dir):
    published_rows = {
        (row.feed, row.file_path, row.position): row.asDict()
        for row in publish_whole_records(spark, data_dir).collect()
    }
    for feed in ("flights", "passengers", "tickets"):
        for record in brute_force.records(data_dir, feed):
            actual = published_rows.pop((feed, record.file_path, record.position))
            assert all(
                name in actual or f"{name}_2" in actual for name in record.fields
            )
            assert actual.get("remarks") == record.fields.get("remarks")
    assert not published_rows


def test_unknown_fields_become_typed_columns(spark, awkward_dir, output_dir):
    publish_whole_records(spark, awkward_dir, output_dir)
    types = {
        feed: dict(spark.read.parquet(f"{output_dir}/whole_records/{feed}").dtypes)[
            field
        ]
        for feed, field in {
            "flights": "gate",
            "passengers": "miles",
            "tickets": "bags",
        }.items()
    }
    assert types == {"flights": "string", "passengers": "double", "tickets": "bigint"}


def test_replace_table_drops_old_partitions_and_keeps_partition_values_as_strings(
    spark, output_dir
):
    for month in ("12", "01"):
        df = spark.createDataFrame([(month, 1)], "month string, flights int")
        written_df = replace_table(df, output_dir, ["month"])
    assert collect_rows(written_df) == [("01", 1)]


def test_append_is_idempotent_and_read_skips_uncommitted_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), {"id": "bigint"})
    assert table.read().count() == 0
    for batch_id in (0, 1, 1, 2):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    (tmp_path / "batch_id=2" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(0,), (1,)])


def test_read_near_prunes_to_partitions_of_new_rows(spark, output_dir):
    table = BatchTable(
        spark, output_dir, {"id": "bigint", "period": "bigint"}, ["period"]
    )
    df = spark.range(9).selectExpr("id", "id % 3 AS period")
    table.append(df, 0)
    pruned_df = table.read_near(df.where("id = 4"), before=1)
    assert_same_rows(pruned_df, [(1, 1), (4, 1), (7, 1)])
    assert "PartitionFilters: [isnotnull(period" in final_plan(pruned_df)


def test_running_totals_are_correct_after_retries_and_compaction(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "REWRITE_EVERY", 3)
    schema = {"key": "string", "total": "bigint", "peak": "bigint"}
    table = KeyedTable(spark, output_dir, schema, ["key"])
    keys_by_batch = [
        ["once", None],
        ["often", None],
        ["often"],
        ["often", "late"],
        [None],
    ]
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        rows = [(key, 10, batch_id % 3) for key in keys_by_batch[batch_id]]
        table.accumulate(
            spark.createDataFrame(rows, to_ddl(schema)), batch_id, maxima=["peak"]
        )
    totals_df = table.read()
    assert_same_rows(
        totals_df, [("once", 10, 0), (None, 30, 1), ("often", 30, 2), ("late", 10, 0)]
    )
    assert {path.split("/")[-3] for path in totals_df.inputFiles()} == {
        "batch_id=3",
        "batch_id=4",
    }


def test_small_batch_reads_only_matching_buckets(spark, output_dir):
    def get_input_files(result_df):
        return {path for (path,) in result_df.select(input_file_name()).collect()}

    schema = {"id": "bigint", "period": "bigint"}
    df = spark.range(5000).selectExpr("id", "id % 3 AS period")
    BatchTable(
        spark, f"{output_dir}/log", schema, ["period"], ["id"], buckets=7
    ).append(df, 0)
    KeyedTable(spark, f"{output_dir}/keyed", schema, ["id"], buckets=7).open(df)

    batch_df = df.where("id = 4")
    batch_table = BatchTable(spark, f"{output_dir}/log", schema, ["period"], ["id"])
    keyed_table = KeyedTable(spark, f"{output_dir}/keyed", schema, ["id"])
    for pruned_df in (
        batch_table.read_near(batch_df, before=1),
        keyed_table.read(near=batch_df),
    ):
        assert (4, 1) in collect_rows(pruned_df) and len(
            get_input_files(pruned_df)
        ) == 1


def test_compaction_deletes_only_superseded_batches_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "REWRITE_EVERY", 2)
    for run_batch_ids in ([0], [1, 2, 3, 4, 5, 6, 6]):
        table = KeyedTable(spark, str(tmp_path), {"id": "bigint"}, ["id"], buckets=1)
        for batch_id in run_batch_ids:
            table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(path.name[-1] for path in tmp_path.glob("batch_id=*")) == list("0456")
    assert_same_rows(table.read(), spark.range(7))
