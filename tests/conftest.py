"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footfall.sinks import scratch
from footfall.sinks.files import Location
from tests import odd_data
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("footfall-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny jobs, so planning and compilation dominate the runtime.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # This time zone has a DST gap within the test data; no result may depend on it.
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map each dataset name to a directory containing the four input tables."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    edge_case_tables = (
        odd_data.history(),
        odd_data.generate_feed(),
        odd_data.lines(),
        odd_data.generate_erasure_requests(),
    )
    return {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
        "large": str(data_root / "sf0.1"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), *edge_case_tables),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def stages_kept(monkeypatch):
    """Disable cleanup of staged tables so the DataFrames that read them can be re-executed."""
    monkeypatch.setattr(scratch.ManagedFolder, "remove", lambda folder: None)


@pytest.fixture
def frames_of(monkeypatch):
    """Provide a runner that returns an operator's staged DataFrames followed by its result."""
    staged_dfs = []
    original_write_measured = scratch.write_measured

    def record_and_write(df, write, /, **metrics):
        staged_dfs.append(df)
        return original_write_measured(df, write, **metrics)

    def run_operator(operator, *inputs):
        staged_dfs.clear()
        result = operator(*inputs)
        return [*staged_dfs, result]

    monkeypatch.setattr(scratch, "write_measured", record_and_write)
    return run_operator
