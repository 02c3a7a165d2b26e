"""Shared fixtures for the Spark session and test data folders."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from cinelake.session import build_session
from tests.catalogues import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Far from UTC, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # The tests run thousands of tiny jobs, so startup time matters more than throughput.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("cinelake tests", settings)
    yield session
    session.stop()


@pytest.fixture
def spark_settings(spark):
    """Return a context manager that overrides SQL settings and restores them on exit."""

    @contextmanager
    def override_settings(settings: dict[str, str]):
        original = spark.conf.getAll
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in spark.conf.getAll.items():
                if key not in original:
                    spark.conf.unset(key)
                elif value != original[key]:
                    spark.conf.set(key, original[key])

    return override_settings


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a generated catalogue of about 5,000 titles and 30,000 credits."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
