"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.building import SAMPLE_LINES, build_star, write_tables
from tillstar import Star, build_session
from tillstar.sinks.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session that retries each failed task once, to mimic task retries on a cluster."""
    session_dir = tmp_path_factory.mktemp("session")
    jvm_options = f"-Dderby.system.home={session_dir} -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": jvm_options,
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(session_dir / "catalog"),
        # Above this limit Spark evicts skipped stages first, including recent ones that `rows_moved` looks up.
        "spark.ui.retainedStages": "100000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark settings, and restore the original values after the test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in odd_tables.tables()}
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def shop(spark: SparkSession) -> Star:
    """Build a star schema with six order lines, small enough to compute expected results by hand."""
    return build_star(spark, SAMPLE_LINES)
