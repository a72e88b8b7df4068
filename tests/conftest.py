"""Shared fixtures: one local Spark session and the folder holding the test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``
(a small copy of the tables with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from stockweave.session import build_session

# Instants collected from Spark become naive datetimes in the process time zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="stockweave-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="stockweave-tests-"))
    yield session
    session.stop()
