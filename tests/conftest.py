"""Shared fixtures: one local Spark session, the test-data folders, and a DuckDB comparer."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.compare import duck_views
from tessera.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-tests-")
    session = build_session(
        "local[4]", "tessera-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch,
         "spark.sql.adaptive.coalescePartitions.enabled": "true"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_views(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_views(odd)
