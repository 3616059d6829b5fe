"""Shared fixtures: one Spark session and the folders of the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from ctrkit.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app_name="ctrkit-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ctrkit-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{DATA_ROOT}/odd"


