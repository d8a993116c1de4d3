"""Shared fixtures: one local Spark session for the whole test run and the
folder holding the sample tables (from TEST_DATA_DIR)."""

from __future__ import annotations

import os
import tempfile

import pytest

from podium.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {}
    if not os.environ.get("SPARK_CHECKPOINT_DIR_SET"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="podium-test-")
    session = build_session("local[4]", shuffle_partitions=4, extra=extra)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
