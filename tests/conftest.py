"""Shared fixtures for the Spark session and capture datasets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tapetalk.operators.running import ROWS_PER_SLICE_SETTING
from tests.awkward_rows import write_edge_case_capture

# The tests run thousands of tiny stages. These settings cut overhead without affecting results.
_TEST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xmn1g"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "1m",
}


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the capture in TEST_DATA_DIR that plans are checked on",
    )


@pytest.fixture(scope="session")
def spark():
    """Create a session with an unusual time zone and very small slices to expose bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config(ROWS_PER_SLICE_SETTING, "20")
        .config("spark.driver.memory", "4g")
        .config(map=_TEST_SPARK_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def captures():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 captures."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_capture(captures, request, tmp_path_factory):
    """Return the path to a copy of the selected capture with all known edge-case rows appended."""
    capture_dir = tmp_path_factory.mktemp("capture")
    write_edge_case_capture(
        f"{captures}/{request.config.getoption('--scale')}", capture_dir
    )
    return str(capture_dir)
