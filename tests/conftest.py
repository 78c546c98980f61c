"""Shared fixtures: one local session for the whole run."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from waypulse.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="waypulse-tests-")
    builder = (SparkSession.builder.master("local[4]").appName("waypulse-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.default.parallelism", "4"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(work, "shared"))
        session.sparkContext.setCheckpointDir(os.path.join(work, "rdd-checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


os.environ["TZ"] = "UTC"
try:
    import time as _time
    _time.tzset()
except AttributeError:
    pass
