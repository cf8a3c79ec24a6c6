"""Shared fixtures: one local Spark session per test run, and the sample archive folders.

The folder holding the sample archives (``sf0.001``, ``sf0.01``, ``sf0.1``) comes
from the ``TEST_DATA_DIR`` environment variable; tests that need it fail
loudly when it is unset.
"""

from __future__ import annotations

import os

import pytest

from headway.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("work")
    session = build_session("local[4]", app_name="headway-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(work),
                                   "spark.sql.adaptive.coalescePartitions.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_archive(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_archive(data_dir) -> str:
    """The small archive with nulls, repeated rows and repeated keys."""
    return os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
