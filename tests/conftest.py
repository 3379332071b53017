"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder containing sf0.001, sf0.01 and sf0.1."""

import os
from contextlib import chdir
from pathlib import Path

import pytest
from tablesmith.session import local_session
from tests.data import DataFolder
from tests.odd_rows import write_with_edge_cases


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this subfolder of TEST_DATA_DIR as it is, without odd rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start Spark outside the repository so that, as on a cluster, workers cannot import the package."""
    with chdir(tmp_path_factory.mktemp("spark")):
        return local_session(
            "tablesmith-tests", cores=min(8, os.cpu_count()), memory="6g"
        )


@pytest.fixture(scope="session")
def data(request, tmp_path_factory) -> DataFolder:
    """Return the tables for end-to-end query tests: sf0.01 with edge-case rows added."""
    root = Path(os.environ["TEST_DATA_DIR"])
    if subfolder := request.config.getoption("--tables", None):
        return DataFolder(str(root / subfolder))
    folder = tmp_path_factory.mktemp("tables")
    write_with_edge_cases(root / "sf0.01", folder)
    return DataFolder(str(folder))


@pytest.fixture(scope="session")
def small_data() -> DataFolder:
    return DataFolder(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"))
