"""Shared fixtures: one local session, the test-data folder and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest

from leakwatch.session import build_session


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="leakwatch-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    # The checkpoint folder is a cluster setting; bring one only where none is named.
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="leakwatch-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
