"""One local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest

from tickflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tickflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickflow-test-ckpt-"))
    yield session
    session.stop()
