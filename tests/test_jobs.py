"""Tests for behaviour common to all jobs: CLI, empty input, scans and the checkpoint directory."""

import json
from inspect import Parameter, signature
from types import SimpleNamespace

import pytest

from skyledger import cli, filesystem, workspace
from skyledger.plans import enrichment, lookups
from skyledger.sources.tables import read_table
from tests.support import final_plan, run_selected_jobs, write_tables

# These jobs report on tables, columns or feeds, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "audit_delivery": 5,
    "export_json_snapshots": 19,
    "profile_columns": 30,
}
# These jobs read the output of other jobs.
READER_JOB_PREFIXES = ("list_", "compare_publications")


@pytest.fixture(scope="module")
def results_when_empty(request, spark, tmp_path_factory):
    return run_selected_jobs(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize(
    "name",
    [name for name in cli.find_jobs() if not name.startswith(READER_JOB_PREFIXES)],
)
def test_job_runs_on_empty_tables(results_when_empty, name):
    assert results_when_empty[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_forwards_options_to_job(command_line, awkward_dir, tmp_path, capsys):
    result_dir = tmp_path / "result"
    command_line(
        "passenger_manifest",
        awkward_dir,
        "07400",
        "--as-of=2020-03-05",
        "--json",
        result_dir,
    )
    lines = [
        line
        for part in result_dir.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    ages = {record["birthDate"]: record["age"] for record in map(json.loads, lines)}
    assert ages["5 de marzo de 1990"] == 30
    assert "seatNumber" in capsys.readouterr().out


def test_cli_limits_files_per_micro_batch(command_line, awkward_folder, tmp_path):
    options = ["--output-dir", tmp_path, "--files-per-batch", 3]
    command_line("stream_ticket_files", awkward_folder, *options)
    assert len(list(tmp_path.glob("ticket_files/load_log/batch_id=*"))) == 2


def test_as_of_defaults_to_today_and_flight_has_no_default():
    for job in cli.find_jobs().values():
        defaults = {
            name: param.default for name, param in signature(job).parameters.items()
        }
        assert defaults.get("as_of") is None
        assert defaults.get("flight", Parameter.empty) is Parameter.empty
    assert cli.build_parser().parse_args(["refresh_snapshots", "inbox"]).as_of is None


@pytest.mark.parametrize("job", [lookups.tickets_by_flight, lookups.passenger_manifest])
def test_lookups_reject_non_integers_and_return_empty_for_unknown_flights(
    spark, awkward_dir, job
):
    with pytest.raises(ValueError, match="Not an integer"):
        job(spark, awkward_dir, "abc")
    assert [
        job(spark, awkward_dir, flight).count() for flight in ("999", "9" * 30)
    ] == [0, 0]


def test_lookup_pushes_filter_down_to_scan(spark, awkward_dir):
    filtered_df = lookups.filter_by_flight_number(
        read_table(spark, awkward_dir, "tickets"), "07400"
    )
    assert "EqualTo(flight_number,7400)" in final_plan(filtered_df)


def test_enrichment_scans_tickets_once_with_column_pruning_and_no_python_udfs(
    spark, awkward_dir
):
    plan = final_plan(enrichment.enrich_stored_flights(spark, awkward_dir, None))
    assert (
        plan.count("ReadSchema: struct<flight_number:bigint,passenger_id:string>") == 1
    )
    assert not any(
        token in plan for token in ("ticket_seq", "Python", "Cartesian", "NestedLoop")
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in path for path in files)


def test_cleanup_removes_only_intermediate_tables(spark, awkward_dir):
    output_df = enrichment.flights_enriched(spark, awkward_dir)
    intermediate_df = workspace.materialize(spark.range(3))
    workspace.cleanup_intermediate_tables(spark)
    assert not any(
        filesystem.exists(spark, path) for path in intermediate_df.inputFiles()
    )
    assert all(filesystem.exists(spark, path) for path in output_df.inputFiles())


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
