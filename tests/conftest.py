"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "6g")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hourgrid-tests-"))
    return session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="hourgrid-test-")
