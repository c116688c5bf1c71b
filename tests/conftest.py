"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from skyledger.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import settings, write_folder_delivery, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use an unusual time zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied():
    """Return a function that maps a scale factor to its test data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return lambda scale_factor: str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory, awkward_dir):
    """Write the edge-case delivery as raw files under a path that requires URI escaping."""
    return write_folder_delivery(
        tmp_path_factory.mktemp("raw") / "entrega 1+ñ", awkward_dir
    )


@pytest.fixture(scope="class", params=["awkward", "sf0.01"])
def data_dir(request, spark, awkward_dir, supplied):
    """Yield each dataset's directory.

    Auto-broadcast is disabled for the edge-case data so its joins shuffle, as large tables would.
    """
    if request.param != "awkward":
        yield supplied(request.param)
        return
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield awkward_dir


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
