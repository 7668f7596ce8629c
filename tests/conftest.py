"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import LARGE_INPUT_CONF, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The suite runs hundreds of tiny queries, which finish faster without the JVM's optimising JIT compiler.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to expose any dependency on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def generated_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> Path:
    return odd_tables.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> Path:
    return odd_tables.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def null_dir(spark, tmp_path_factory) -> Path:
    return odd_tables.write_null_tables(tmp_path_factory.mktemp("nulls"))


@pytest.fixture(params=["generated_dir", "odd_dir", "empty_dir", "null_dir"])
def any_dir(request) -> str:
    """Run a test against the generated, edge-case, empty and null datasets."""
    return str(request.getfixturevalue(request.param))


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
