"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from escale.session import build_session
from tests.awkward_data import write_edge_case_tables


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone because results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_dir), folder)
    return str(folder)


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    overridden_keys = []

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so that small shuffles span multiple partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
