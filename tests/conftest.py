"""Shared fixtures: the Spark session and the data directories that queries are tested against."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from leaselens.session import SPARK_SETTINGS
from leaselens.sources.store import Store
from tests import odd_tables
from tests.helpers import settings, write_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Code generation dominates the runtime on tiny tables, so let streaming queries share generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Use a time zone with DST to expose unintended conversions through the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
}
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also run every plan on the sample and on empty tables",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("thorough"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("thorough")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a four-core local session that retries failed tasks, as a cluster would."""
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = (
        SparkSession.builder.master("local[4, 2]")
        .config(map=SPARK_SETTINGS | TEST_SETTINGS | checkpoint_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def scattered(spark):
    """Disable automatic broadcast joins and partition coalescing so that small tables are planned like large ones."""
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build(seed=1))


@pytest.fixture(params=["odd", pytest.param("sample", marks=pytest.mark.thorough)])
def data_dir(request):
    """Provide the edge-case tables with forced shuffles, then the sample tables with Spark's defaults."""
    if request.param == "odd":
        request.getfixturevalue("scattered")
    return request.getfixturevalue(f"{request.param}_dir")
