"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from crewload import build_session
from tests.helpers import write_data
from tests.odd_rows import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Realistic dataset with about 80 employees."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Realistic dataset with about 800 employees, large enough for model evaluation."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small dataset in which nearly every row is an edge case."""
    return write_data(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset in which every table is empty."""
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)
