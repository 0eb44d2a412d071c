"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from dugout.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)
