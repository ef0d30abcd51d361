"""Streaming upsert of change logs into raw tables with a version guard.

Each change log is read as a file stream. ``foreachBatch`` keeps, per key, the newest
version in the micro-batch and applies it only when it is strictly newer than the stored
row, so late, repeated and out-of-order rows settle the same way whatever the batch
boundaries. Applied rows go to a fresh ``attempt=<id>`` folder, then a commit row
``(batch_id, attempt)`` is appended; readers only see committed attempts. A micro-batch
replayed after a restart finds its commit and is skipped, and the guard makes any
re-application a no-op, so restarts neither lose nor double-apply rows.

State lives in these tables, not in the streaming state store, and no event-time
watermark is used: a watermark would drop late rows, which must all count.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from agora.operators.versions import newest_per_key
from agora.schemas import CHANGE_LOGS, TableSpec


class VersionedTable:
    """One keyed table stored as committed attempts of applied rows."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema("batch_id long, attempt string").parquet(self._commits)
        except AnalysisException:
            return self.spark.createDataFrame([], "batch_id long, attempt string")

    def versions(self) -> DataFrame:
        """Every version that a committed attempt has applied."""
        schema = self.spec.source_schema.add("attempt", StringType())
        commits = self.commits().select("attempt").distinct()
        if commits.isEmpty():
            return self.spark.createDataFrame([], self.spec.source_schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/data").join(commits, "attempt", "left_semi").drop("attempt")

    def current(self) -> DataFrame:
        """Newest stored version per key among committed attempts; each attempt holds one row per key."""
        single = self.commits().select("attempt").distinct().count() == 1
        return self.versions() if single else newest_per_key(self.versions(), self.spec.key)

    def upsert(self, batch: DataFrame, batch_id: int) -> int:
        """Apply one micro-batch; returns the number of keys applied (0 when replayed)."""
        if self.commits().filter(F.col("batch_id") == batch_id).limit(1).count():
            return 0
        key = list(self.spec.key)
        incoming = newest_per_key(batch, key, tiebreak=[F.col("committed_at").desc()])
        stored = self.current().select(*key, F.col("updated_at").alias("_stored_u"))
        applied = incoming.join(stored, key, "left").filter(
            F.col("_stored_u").isNull() | (F.col("updated_at") > F.col("_stored_u"))
        ).drop("_stored_u")
        attempt = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        applied = applied.cache()
        n = applied.count()
        applied.write.mode("errorifexists").parquet(f"{self.root}/data/attempt={attempt}")
        applied.unpersist()
        self.spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string").coalesce(1).write.mode(
            "append"
        ).parquet(self._commits)
        return n


def change_log_stream(spark: SparkSession, path: str, spec: TableSpec, max_files: int | None = None) -> DataFrame:
    """A change log as a file stream with its declared schema (``path`` is a folder or glob)."""
    reader = spark.readStream.schema(spec.source_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def start_upserts(
    spark: SparkSession,
    paths: dict[str, str],
    out_root: str,
    checkpoint_root: str,
    available_now: bool = True,
    max_files: int | None = None,
):
    """Start one streaming upsert per change log; returns the started queries."""
    queries = []
    for name, path in paths.items():
        spec = CHANGE_LOGS[name]
        table = VersionedTable(spark, f"{out_root.rstrip('/')}/{name}", spec)
        writer = change_log_stream(spark, path, spec, max_files).writeStream.foreachBatch(
            lambda df, epoch, t=table: t.upsert(df, epoch)
        ).option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")
        queries.append(writer.queryName(f"upsert_{name}").start())
    return queries
