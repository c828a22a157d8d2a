"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest

from billmill.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


def get_data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "billmill tests",
        {
            # Use all cores and retry failed tasks once.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a small, realistic dataset."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Path to a dataset large enough to evaluate estimates and models."""
    return get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a dataset consisting almost entirely of edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
