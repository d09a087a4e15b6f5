"""Shared fixtures for the Spark session and the sample tables under TEST_DATA_DIR."""

import os
from pathlib import Path

import pytest

from lendlens.session import build_session
from tests.helpers import LARGE_DATA_SETTINGS, settings
from tests.odd_tables import write_null_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Suites in the same process share a Spark session, so they must use the same directories.
    base_dir = tmp_path_factory.getbasetemp()
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def null_dir(tiny_dir, tmp_path_factory):
    return write_null_tables(tiny_dir, tmp_path_factory.mktemp("null"))


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
