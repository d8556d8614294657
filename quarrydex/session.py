"""Session settings the jobs rely on, and the shared folder for checkpoints and job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the parsing and join code depends on for correct results or for skew handling.
REQUIRED_CONF = {
    # A JSON object that repeats a key keeps the last value instead of failing the job.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs need; safe to call many times."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def task_partitions(spark: SparkSession) -> int:
    """A partition count for CPU-heavy work on few bytes: at least one per core.

    Adaptive execution merges small shuffle partitions by size; work such as tokenising bodies
    or parsing query texts costs far more CPU than its bytes suggest, so it is repartitioned to
    this fixed count, which adaptive execution keeps.
    """
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the folder must be named by ``spark.checkpoint.dir`` (or set on the context).
    Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="quarrydex-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path for one job's output inside the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "quarrydex-out", f"{name}-{uuid.uuid4().hex[:12]}")
