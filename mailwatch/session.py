"""Spark session settings the jobs rely on, and the shared work folder for job state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock (log days are UTC days), adaptive execution with
# partition coalescing and skew-join splitting (one account can hold a large share of all rows).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Defaults for cluster sessions at large scale, applied only where the setting is unset: shuffles
# start wide (so a 100 TB shuffle is split into blocks a task can hold) and adaptive execution
# coalesces them to the advisory size; file scans are split into blocks of the same order.
CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "2048",
}


def build_session(master: str | None = None, app_name: str = "mailwatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    if not (spark.sparkContext.master or "").startswith("local"):
        apply_cluster_defaults(spark, set(conf))
    return spark


def apply_cluster_defaults(spark: SparkSession, chosen: set[str] = frozenset()) -> None:
    """Set the large-scale defaults that neither the caller nor the cluster configuration set."""
    launched = spark.sparkContext.getConf()
    for key, value in CLUSTER_DEFAULTS.items():
        if key not in chosen and not launched.contains(key):
            spark.conf.set(key, value)


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (time zone above all) on an existing session."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; it is read, never invented. Only a
    local-mode session without the setting (tests, a laptop) gets a fresh private folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state")
        root = tempfile.mkdtemp(prefix="mailwatch-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's state and outputs under the shared checkpoint root.

    A fresh ``run_id`` per call keeps runs apart; pass a fixed one to resume or re-run a job.
    """
    return os.path.join(checkpoint_root(spark), job, run_id or uuid.uuid4().hex)
