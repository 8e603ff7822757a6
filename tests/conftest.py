"""Shared pytest fixtures."""

import os

import pytest

from millrace.plans.replay import Replay
from millrace.session import build_session
from tests.support import store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "millrace-tests",
        {
            # Retry failed tasks once to mimic cluster behavior.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the dataset directory for the scale factor used to compare query results."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["data_dir", "odd_dir"])
def filled_tables(request):
    """Parametrize a test over the standard and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def any_tables(request):
    """Parametrize a test over the standard, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def replay(spark):
    """Provide isolated directories, catalog tables and a relational database for each test."""
    return Replay(spark)
