"""Session settings the library relies on, and where it may write scratch tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

#: Runtime SQL settings every job applies. Business times are zone-less wall-clock values,
#: load times are UTC, and AQE re-plans joins and splits skewed partitions at runtime. Arrow
#: batches of long texts are bounded in bytes, since a task holds them on both sides.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}

#: Independent jobs that ``run_together`` submits at a time.
JOBS_AT_ONCE = 8


def run_together(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """``action(item)`` for every item, a few at a time; returns the results in order.

    The Spark jobs of one small table leave most cores idle, so independent tables share them.
    """
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(action), item) for item in items]]


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings; safe to call on a shared session."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only when it is
    unset in a local session, as in a test, does the library create a private folder and
    register it as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
    if not root:
        root = tempfile.mkdtemp(prefix="agora-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job's written tables."""
    return f"{checkpoint_root(spark)}/agora-work/{purpose}-{uuid.uuid4().hex[:12]}"
