"""Shared fixtures for the Spark session, input datasets and warehouses."""

import os
from pathlib import Path

import pytest

from tapehouse.operators.skew import ROWS_PER_TASK_SETTING
from tapehouse.session import build_session
from tapehouse.sources.schemas import (
    ARCHIVED_BARS,
    FEED_BY_TABLE,
    PRICE_PAYLOADS,
    RAW_TABLES,
)
from tapehouse.sources.warehouse import Warehouse
from tests.builders import write_input_file

# Exercise large-input code paths on small data: low split threshold, no auto-broadcast joins.
SMALL_TASK_SETTINGS = {
    ROWS_PER_TASK_SETTING: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs finish faster without the JVM's slow optimizing (C2) compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Allow concurrent test sessions to share generated classes.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        # Use a zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_market() -> str:
    """Return the path to a year of synthetic trading data with typical data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory) -> str:
    """Return a directory in which every input table exists but is empty."""
    data_dir = tmp_path_factory.mktemp("empty-market")
    for spec in (
        *RAW_TABLES.values(),
        *FEED_BY_TABLE.values(),
        PRICE_PAYLOADS,
        ARCHIVED_BARS,
    ):
        write_input_file(data_dir, spec, [])
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def small_tasks(spark):
    for name, value in SMALL_TASK_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in SMALL_TASK_SETTINGS:
        spark.conf.unset(name)
