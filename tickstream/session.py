"""Session settings and per-job working folders.

Streaming jobs keep checkpoints, snapshots and landing tables in a shared folder. That folder
is the one the cluster names in ``spark.checkpoint.dir``; every job run takes a new,
uniquely named subfolder of it and never writes anywhere else.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session time, adaptive execution with skew handling,
# last-wins for repeated keys inside a JSON document instead of failing the task, and the
# RocksDB state store for many keys. The web UI stays off unless asked for.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "tickstream", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides or adds settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


# Day folders that one task writes side by side. Without this a task sorts all its rows by day
# first, in memory that grows with its share of the input; only rows of further days are sorted.
OPEN_DAY_FILES = 100


def apply_job_settings(spark: SparkSession) -> None:
    """Settings that every job needs, applied to an existing session: a JSON document that repeats
    a key keeps the last value instead of failing the task, and rows go to their day's file
    without a sort, unless the session sets its own number of open files."""
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0")) <= 0:
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_DAY_FILES))


def job(fn):
    """Marks a job function ``(spark, tables_dir, ...)``: applies the job settings first."""
    import functools

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        apply_job_settings(spark)
        return fn(spark, *args, **kwargs)

    return run


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that every executor can reach"
        )
    return root.rstrip("/")


def job_workspace(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tickstream/{job}-{uuid.uuid4().hex[:12]}"
