"""Shared fixtures: one local Spark session and the folder of test data sets.

The data sets (``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``) live in the folder named by the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01, sf0.1 and odd data sets")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from barsift.session import build_session

    repo = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = repo + os.pathsep + os.environ.get("PYTHONPATH", "")
    session = build_session("local[4]", app_name="barsift-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barsift-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> Path:
    """A fresh folder for one test's output."""
    return Path(tempfile.mkdtemp(prefix="barsift-test-", dir="/tmp"))
