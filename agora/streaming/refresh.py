"""Per-micro-batch refresh: load, snapshot, rebuild, check, reconcile.

All seven change logs are read as one stream of ``(table_name, row)`` records. Each
micro-batch is split by table, upserted into the raw tables with the version guard, and
then the warehouse is rebuilt as written tables over the new raw state, the quality gate runs on it and,
only if the gate passes, raw is reconciled against the facts. One result row per batch is
appended to a results table; a failing step stops that batch's later steps only.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.plans import reconcile, warehouse_build
from agora.plans.schedule import RunSchedule
from agora.plans.warehouse import DAILY_RUNS, Warehouse
from agora.schemas import CHANGE_LOGS
from agora.streaming.upsert import VersionedTable, change_log_stream

#: Microsecond timestamps survive the JSON envelope only with an explicit format.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

RESULT_SCHEMA = "batch_id long, applied long, gate_errors long, gate_status string, reconcile_ok boolean"


def enveloped(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Union of the change-log streams as ``(table_name, row)`` JSON records."""
    parts = []
    for name, path in paths.items():
        s = change_log_stream(spark, path, CHANGE_LOGS[name])
        parts.append(s.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*s.columns), JSON_OPTIONS).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class RefreshJob:
    """The per-batch pipeline over raw tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, translation: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.translation = translation
        self.tables = {n: VersionedTable(spark, f"{self.root}/raw/{n}", spec) for n, spec in CHANGE_LOGS.items()}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        applied = 0
        for name, table in self.tables.items():
            rows = batch.filter(F.col("table_name") == name).select(
                F.from_json("row", CHANGE_LOGS[name].source_schema, JSON_OPTIONS).alias("r")
            ).select("r.*")
            applied += table.upsert(rows, batch_id)
        batch.unpersist()
        current = {n: t.current() for n, t in self.tables.items()}
        current["category_translation"] = self.translation
        # The snapshot history is replayed from every version stored so far.
        people = self.tables["customers"].versions()
        latest = people.agg(F.max("committed_at")).first()[0] or DAILY_RUNS.first
        schedule = RunSchedule.daily(DAILY_RUNS.first, max(latest, DAILY_RUNS.first) + timedelta(days=1))
        staged = ("stg_orders", "stg_order_items", "stg_payments", "stg_reviews")
        wh = Warehouse(self.spark, current, customers_log=people, schedule=schedule, persist=staged)
        # Checks read every model many times, so they read the written ones.
        build = warehouse_build.write_models(wh, f"{self.root}/models/{batch_id}-{uuid.uuid4().hex[:12]}")
        tables = warehouse_build.checked_tables(wh)
        gate = warehouse_build.written_gate(build, wh, tables).collect()
        gate_row = next(r for r in gate if r["check_name"] == "gate")
        ok = None
        if gate_row["status"] == "pass":
            facts = {name: build.read(name) for name in ("fct_orders", "fct_order_items", "fct_reviews")}
            totals = reconcile.reconcile_mart_totals(tables, facts)
            ok = all(r["ok"] for r in totals.collect())
        wh.release()
        result = self.spark.createDataFrame(
            [(batch_id, applied, gate_row["failures"], gate_row["status"], ok)], RESULT_SCHEMA
        )
        result.coalesce(1).write.mode("append").parquet(f"{self.root}/_refresh_runs")

    def results(self) -> DataFrame:
        return self.spark.read.schema(RESULT_SCHEMA).parquet(f"{self.root}/_refresh_runs")


def start_refresh(spark: SparkSession, paths: dict[str, str], job: RefreshJob, checkpoint_dir: str, available_now: bool = True):
    writer = enveloped(spark, paths).writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")
    return writer.queryName("warehouse_refresh").start()
