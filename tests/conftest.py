"""Shared fixtures: one local Spark session and the folder of landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from episcope.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", "episcope-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{work}/checkpoints",
                                   "spark.sql.warehouse.dir": f"{work}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
