"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from sensorflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), f"sf{scale}")


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="sensorflow-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[4]", "sensorflow-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def small_chunks(spark):
    """Force many chunks so the carry paths of the chunked scans run."""
    key = "sensorflow.scan.chunkRows"
    spark.conf.set(key, "700")
    yield
    spark.conf.unset(key)
