"""Fixtures for the shared Spark session and the jobs' input data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from namesieve import settings
from tests.odd_rows import make_edge_case_tables
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        # Fault injection tests poll for running stages and repeatedly remove their input.
        .config("spark.ui.liveUpdate.period", "0")
        .config("spark.stage.maxConsecutiveAttempts", "20")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with daylight saving time, which must not affect any result.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables with roughly ten thousand rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small tables with nulls, duplicates, ties and extreme values in every column."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def nothing_fits(spark):
    """Force shuffle-based plans by treating every table as too large for memory."""
    limits = {
        settings.AUTOMATON_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, limits):
        yield


@pytest.fixture(params=["in_memory", "shuffled"])
def either_plan(request):
    """Run a test once with in-memory plans and once with shuffle-based plans."""
    if request.param == "shuffled":
        request.getfixturevalue("nothing_fits")
