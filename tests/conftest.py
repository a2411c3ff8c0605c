"""Shared fixtures: a local SparkSession and the test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from aislecast.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY, preferred_settings
from aislecast.sources.tables import TABLE_SCHEMAS
from tests.building import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")

# With only a few hundred rows, query planning and compilation dominate the runtime.
SMALL_DATA_SPARK_CONF = {
    "spark.default.parallelism": "4",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark():
    # A large UTC offset and daylight saving expose any dependence on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=SMALL_DATA_SPARK_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(spark, awkward, tmp_path_factory):
    """Return a data directory where all tables are empty except the saved model tables."""
    tables = {
        name: awkward[name] if name.startswith("saved_") else []
        for name in TABLE_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def nothing_broadcast(spark):
    """Set the broadcast threshold to 0 so every size-checked table is too large to broadcast."""
    with preferred_settings(spark, {BROADCAST_BYTES_KEY: "0"}):
        yield


@pytest.fixture
def small_tasks(spark):
    """Set the per-task row limit to 0 so every model is too large for a single task."""
    with preferred_settings(spark, {TASK_ROWS_KEY: "0"}):
        yield
