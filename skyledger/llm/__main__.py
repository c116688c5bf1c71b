"""The command line of the corpus jobs: ``python -m skyledger.llm JOB CORPUS_DIR OUTPUT_DIR``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from skyledger.llm import jobs
from skyledger.session import build_session
from skyledger.workspace import cleanup_intermediate_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "skyledger.llm", description="Run a corpus job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(name, help=job.__doc__)
            subparser.add_argument("data_dir", help="folder with the corpus tables")
            subparser.add_argument("output_dir", help="new folder for the result")
            subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)

    spark = build_session()
    try:
        options.job(spark, options.data_dir).write.parquet(options.output_dir)
    finally:
        cleanup_intermediate_tables(spark)


if __name__ == "__main__":
    main()
