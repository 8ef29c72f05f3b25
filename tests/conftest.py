"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from claimsift.runtime import BROADCAST_SETTING
from claimsift.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Allow two attempts per task for the task failure tests. The time zone is deliberately far from UTC.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            # Disable the optimizing JIT and checksum files: neither is worth the overhead for thousands of tiny plans.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config options, and restore the original values on teardown."""
    original_values = {}

    def set_option(name: str, value) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def set_broadcast_budget(configure):
    return partial(configure, BROADCAST_SETTING)


@pytest.fixture
def pretend_cores(spark, configure, monkeypatch):
    """Return a function that simulates a cluster's core count for job planning in the current test."""

    def set_parallelism(num_cores: int) -> None:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        configure("spark.sql.shuffle.partitions", num_cores)

    return set_parallelism
