"""Tests that records from unchanged files are reused without being shuffled or copied."""

import random

from skyledger import pinned
from skyledger.plans import changes, publishing
from tests.support import assert_same_rows, final_plan, settings, write_tables


def test_unchanged_records_are_read_in_place_with_large_changed_files(
    spark, tmp_path, monkeypatch
):
    def publish_spy(session, entries, *args):
        published.append(entries["tickets"])
        return publishing.publish_entries(session, entries, *args)

    # Use a long, random synthetic passenger ID so that the file doesn't compress.
    long_id = random.Random(1).randbytes(100_000).hex()
    header = "flightNumber,passengerID\n"
    data_dir = write_tables(
        tmp_path / "delivery",
        ticket_files=[(f"tickets/{i}.csv", None, f"{header}{i},a") for i in (1, 2)],
        changed_files=[("tickets/2.csv", None, f"{header}3,{long_id}", False)],
    )
    published = []
    monkeypatch.setattr(changes, "publish_entries", publish_spy)
    for threshold in ("10k", -1):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            pinned.apply_delivery_changes(spark, data_dir, f"{tmp_path}/output")
            tickets_df = published.pop().select("flightNumber", "passengerID")
            assert_same_rows(tickets_df, [(1, "a"), (3, long_id)])
            assert "ShuffleQueryStage" not in final_plan(tickets_df)
            reads_in_place = any(
                "/snapshots/entries/" in path for path in tickets_df.inputFiles()
            )
            assert reads_in_place == (threshold == "10k")
