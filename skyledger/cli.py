"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

from skyledger import models, plans, streaming
from skyledger.session import build_session
from skyledger.sinks.snapshots import JSON_OPTIONS
from skyledger.streaming.runner import Pace
from skyledger.workspace import cleanup_intermediate_tables

Job = Callable[..., DataFrame]

_HELP = {
    "data_dir": "folder with the stored tables, the delivery, or the output of a refresh",
    "output_dir": "folder for the job's tables (default: a new one under spark.checkpoint.dir)",
    "as_of": "day on which ages are stated, as YYYY-MM-DD (default: today)",
    "flight": "flight number; leading zeros don't matter",
    "newer_dir": "output folder of the later refresh",
    "further_fields": "keep the unknown fields of the flight files beside the usual columns",
    "strict": "stop before publishing if an aircraft file is malformed",
}


def find_jobs() -> dict[str, Job]:
    """Discover all public functions with signature ``(spark, data_dir, ...)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                is_job = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    is_job
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "skyledger", description="Run a flight data job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(find_jobs().items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        subparser.add_argument(
            "--json", metavar="DIR", help="new folder for the result as JSON"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    flag = f"--{name.replace('_', '-')}"
    help_text = _HELP.get(name, f"default: {default}")
    if default is parameter.empty:
        parser.add_argument(name, help=help_text)
    elif name == "pace":
        parser.add_argument(
            "--every", help="keep running at this interval, such as '20 minutes'"
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="most new files in one batch"
        )
    elif name == "as_of":
        parser.add_argument(flag, type=date.fromisoformat, help=help_text)
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true", help=help_text)
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(flag, type=arg_type, default=default, help=help_text)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("show")
    json_dir = options.pop("json")
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)

    spark = build_session()
    try:
        result = job(spark, **options)
        if json_dir:
            result.write.options(**JSON_OPTIONS).json(json_dir)
        if num_rows:
            result.show(num_rows, truncate=40)
    finally:
        cleanup_intermediate_tables(spark)
