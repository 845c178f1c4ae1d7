"""Shared fixtures: one local Spark session and its scratch folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from caskflow.session import build_session

@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="caskflow-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        app_name="caskflow-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.caskflow.lake.dir": os.path.join(scratch, "lake"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
