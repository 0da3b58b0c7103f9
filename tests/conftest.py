"""Shared test fixtures: a local Spark session and the test data directories."""

import os

import pytest

from cellgauge.plans.workflow import run_all_analytics
from cellgauge.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def analytics_dir(spark, sample_data, tmp_path_factory):
    """Directory of full workflow results and models, shared so the traffic model is fit once."""
    output_dir = str(tmp_path_factory.mktemp("analytics"))
    run_all_analytics(spark, sample_data, output_dir)
    return output_dir


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to simulate cluster-scale tables that are too large to broadcast."""
    settings = {
        "spark.cellgauge.broadcastBytes": -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
