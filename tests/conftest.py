"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from duecast.session import build_session
from tests.odd_tables import write_edge_case_tables


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory) -> str:
    return write_edge_case_tables(Path(small_tables), tmp_path_factory.mktemp("odd"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def in_background(spark):
    """Submit work to a thread pool. Small jobs mostly wait, so overlapping them saves time."""
    with ThreadPoolExecutor(4) as pool:
        yield pool.submit
        pool.shutdown(cancel_futures=True)
