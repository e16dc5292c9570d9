"""Shared fixtures: a local SparkSession, the sample data path and a low hot-key threshold."""

import os
from collections.abc import Iterator

import hypothesis
import pytest
from pyspark.sql import SparkSession

from lodesift.scale.joins import TILE_SIZE_CONF_KEY
from lodesift.session import get_session
from tests.helpers import settings

hypothesis.settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session(
        "lodesift tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Honolulu",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def small_tiles(spark: SparkSession) -> Iterator[None]:
    """Treat any key with more than six rows as hot, to exercise the skew-handling code paths."""
    with settings(spark, {TILE_SIZE_CONF_KEY: "6"}):
        yield
