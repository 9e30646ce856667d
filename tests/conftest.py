"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import Phase, settings

from tallycast.session import build_session
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.helpers import TABLE_SCHEMAS, append_parquet_file

# Each example runs a Spark job, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark", max_examples=15, deadline=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(local_cores=8)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in EDGE_CASE_TABLES.items():
        append_parquet_file(data_dir, table_name, rows[::2])
        append_parquet_file(data_dir, table_name, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        append_parquet_file(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def session_settings(spark):
    """Return a context manager that temporarily overrides Spark SQL settings."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="module")
def as_if_large(session_settings):
    """Disable partition coalescing and automatic broadcast joins so that small tables are planned like large ones."""
    with session_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    ):
        yield
