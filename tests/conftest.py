"""Shared fixtures: the Spark session and the input data folders."""

import os
from pathlib import Path

import pytest

from chatpulse.session import build_session
from chatpulse.streaming.runtime import Runtime
from tests import odd_tables
from tests.support import FileStreamFeed


@pytest.fixture(scope="session")
def spark():
    """A local session with a time zone far from UTC, to catch results that depend on it."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return build_session("local[4]", settings)


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the smallest provided dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Path to a provided dataset with enough traffic to evaluate the accuracy of estimates."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to small tables of edge cases."""
    return odd_tables.write_all(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def runtime(tmp_path):
    """A runtime whose jobs process all available input and then stop."""
    return Runtime(f"{tmp_path}/state")


@pytest.fixture
def feed(spark, tmp_path):
    """A file stream that the test can append messages to."""
    return FileStreamFeed(spark, tmp_path / "feed")
