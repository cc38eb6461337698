"""Shared fixtures: one local Spark session and the test-table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from furrow.session import build_session
    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session(
        "local[4]", app_name="furrow-tests", shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "6g",
                    "spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
