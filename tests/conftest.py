"""Shared Spark session and warehouse fixtures."""

import os
from contextlib import ExitStack

import pytest

from adtally.cli import main
from adtally.operators.joins import BROADCAST_BYTES_SETTING, CHUNK_ROWS_SETTING
from adtally.session import build_session, overridden
from tests.support.warehouses import write_edge_case_warehouse, write_empty_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Four cores, and two attempts per task.
    session = build_session("adtally-tests", "local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def run(spark):
    """Run a CLI command in the test session and return its exit code."""
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overridden(spark, settings))


@pytest.fixture
def as_if_huge(configure):
    """Force large-input query plans: no broadcasts, small chunks and no partition coalescing."""
    configure(
        {
            BROADCAST_BYTES_SETTING: 0,
            CHUNK_ROWS_SETTING: 7,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    """Parametrize a test over small-input and large-input query plans."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def warehouse():
    """Return the path to a warehouse with six months of realistic reports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_warehouse(tmp_path_factory):
    """Create a small warehouse in which most rows have data quality issues."""
    return write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["warehouse", "awkward_warehouse"])
def tables(request):
    """Parametrize a test over the realistic and edge-case warehouses."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory):
    """Create a warehouse that is empty except for the header files."""
    return write_empty_warehouse(tmp_path_factory.mktemp("empty"))
