"""Shared fixtures: one local Spark session and the test-data folders named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

from dryspell.session import build_session

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", conf={"spark.sql.shuffle.partitions": "8", "spark.sql.maxMetadataStringLength": "1000"})
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dryspell-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")
