"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from voucherlab.streaming.jobs import ROCKSDB, STATE_STORE


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("voucherlab-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config(STATE_STORE, ROCKSDB)
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="voucherlab-test-warehouse-"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="voucherlab-test-ck-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="voucherlab-test-")


def normalize(value):
    """Comparable form of a collected value: floats rounded, NaN as a token."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9) if abs(value) < 1e6 else float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)
