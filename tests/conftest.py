"""Shared fixtures: one local Spark session, the test tables, and a DuckDB connection over them."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from audit_tables import data_root

# Collected timestamps are rendered in the process zone; compare them in UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from auditlens.session import build_session

    ckpt = tempfile.mkdtemp(prefix="auditlens-ckpt-", dir="/tmp")
    session = build_session("local[4]", app_name="auditlens-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": ckpt, "spark.ui.showConsoleProgress": "false",
                                        "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables")
    return path
