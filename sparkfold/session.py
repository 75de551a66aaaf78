"""Session settings and shared-storage helpers used by the jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed partitions;
# timestamps are treated as UTC wall clock; streaming state may outgrow memory,
# so it is kept in RocksDB.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "sparkfold",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that materialise intermediate tables, cut lineage or keep streaming
    state write under this folder so that work survives the loss of an
    executor.  It must be set by whoever runs the session (a session whose
    checkpoint folder was set with ``SparkContext.setCheckpointDir`` is
    accepted too).
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not path:
        path = sc.getCheckpointDir()
        if not path:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        return path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder under the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), "sparkfold", f"{name}-{uuid.uuid4().hex}")
