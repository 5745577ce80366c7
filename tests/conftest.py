"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os

# One BLAS thread: the exact linear solves in the graph tests share the process with the JVM.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
os.environ.setdefault("OMP_NUM_THREADS", "1")

import tempfile

import pytest

from kestrel.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="kestrel-test-")
    session = build_session(
        "local[8]",
        app_name="kestrel-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": ckpt,
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows data folder")
    return path
