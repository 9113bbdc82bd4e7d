"""Shared fixtures: one local Spark session and the test data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from lakeshop.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="lakeshop-tests",
        **{"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="lakeshop-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(test_data_dir) -> str:
    return os.path.join(test_data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(test_data_dir) -> str:
    return os.path.join(test_data_dir, "odd")


@pytest.fixture()
def scratch_dir(tmp_path) -> str:
    return str(tmp_path)
