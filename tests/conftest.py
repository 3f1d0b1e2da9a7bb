"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

_REPO = str(Path(__file__).resolve().parent.parent)
_TESTS = str(Path(__file__).resolve().parent)
sys.path.insert(0, _REPO)
sys.path.insert(0, _TESTS)
# Python workers start from this environment; let them import test helpers.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [_REPO, _TESTS] + ([os.environ["PYTHONPATH"]] if os.environ.get("PYTHONPATH") else [])
)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from storeledger.session import JOB_SETTINGS, ensure_checkpoint_dir

    builder = (
        SparkSession.builder.master("local[*]")
        .appName("storeledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session)
    yield session
    session.stop()
