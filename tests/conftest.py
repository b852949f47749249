"""Fixtures for the shared Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foldsmith.runtime import SESSION_SETTINGS
from tests.helpers import session_settings
from tests.rough_tables import write_corrupted_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def without_automatic_broadcast(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory):
    return write_corrupted_copy(tiny_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session", params=["small_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
