"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from fleetlens.session import build_session

    # The checkpoint folder comes from spark.checkpoint.dir when the
    # environment sets it; otherwise the library picks a private local one.
    conf = {
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="fleetlens-test-wh-"),
        "spark.fleetlens.asOf": "2026-12-01 00:00:00",
    }
    session = build_session("local[4]", app_name="fleetlens-tests", shuffle_partitions=4, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="fleetlens-test-")
