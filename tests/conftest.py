import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.rough_tables import write_dirty_tables
from tests.support import lowered_thresholds, collect_sorted_rows, write_tables
from tillroll.session import MANY_STAGE_SETTINGS
from tillroll.sources.lake import Lake

# The tests run thousands of tiny queries, so codegen and setup overhead dominate the runtime.
SHORT_QUERY_SPARK_CONF = {
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(map=MANY_STAGE_SETTINGS | SHORT_QUERY_SPARK_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def rough_tables(tiny_tables, tmp_path_factory) -> str:
    return write_dirty_tables(tiny_tables, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def drop(tmp_path) -> Path:
    return tmp_path / "drop"


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that runs a job on tables passed by keyword and collects its sorted rows."""
    return lambda job, **tables: collect_sorted_rows(
        job(spark, write_tables(tmp_path / "tables", **tables))
    )


@pytest.fixture
def as_if_large(spark):
    with lowered_thresholds(spark):
        yield
