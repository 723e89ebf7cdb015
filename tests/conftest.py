"""Shared fixtures: one local Spark session, the table folders and a DuckDB view set."""

from __future__ import annotations

import os
import tempfile

import pytest

from quadrangle.session import build_session, ensure_checkpoint_dir


def data_dir(scale: str) -> str:
    """The folder of one table set, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="quadrangle-test-"))
    yield session


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")
