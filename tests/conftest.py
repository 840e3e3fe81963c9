"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="paperlens-tests-")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("paperlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir(tmp_path) -> str:
    """A folder private to one test (for written datasets)."""
    return str(tmp_path)


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"
