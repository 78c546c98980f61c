"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock for all hour and date logic,
# adaptive execution for runtime coalescing and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # streaming state (dedup keys, open windows) kept on local disk, not the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "waypulse",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged tables and lineage cuts go below it, so
    they survive the loss of any executor. Where the setting is absent, a
    single-machine session gets a folder of its own and keeps it; a cluster
    session raises, as a machine-local folder is no safe default there.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        value = tempfile.mkdtemp(prefix="waypulse-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder below the shared work folder."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
