"""The scheduled refresh of the warehouse for one cutoff, as steps that a restart can go on from.

The steps are load, snapshot, build, check and reconcile. The first one that fails ends the
refresh. A journal notes when a step begins and how it ended, so a refresh that was
interrupted continues with the step it was in, in any session, and repeats no finished one.

Every build has a folder of its own. Readers find it through the journal once all ten models
are written, so until then they see the models of the refresh before.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.plans import raw_audit, reconcile, warehouse_build
from agora.plans.history_store import HistoryStore
from agora.plans.load import LOOKBACK, RawStore
from agora.plans.schedule import RunSchedule
from agora.plans.warehouse import Warehouse
from agora.schemas import CHANGE_LOGS
from agora.sources.changelog import SourceSet

STEPS = ("load", "snapshot", "build", "check", "reconcile")
#: ``event`` is ``started``, ``done``, ``failed`` or ``skipped``.
JOURNAL_SCHEMA = "cutoff timestamp_ntz, step string, event string, result bigint, location string, noted_at timestamp_ntz"


class Refresh:
    """The warehouse stored under one folder: raw tables, address history, models and journal."""

    def __init__(self, spark: SparkSession, root: str, sources: SourceSet, lookback: timedelta = LOOKBACK):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sources = sources
        self.lookback = lookback
        self.store = RawStore(spark, f"{self.root}/load")
        self.history = HistoryStore(spark, f"{self.root}/history")

    # journal
    def journal(self) -> DataFrame:
        try:
            return self.spark.read.schema(JOURNAL_SCHEMA).parquet(f"{self.root}/_journal")
        except AnalysisException:
            return self.spark.createDataFrame([], JOURNAL_SCHEMA)

    def _note(self, cutoff: datetime, *events: tuple) -> None:
        """Append ``(step, event, result, location)`` rows, all or none."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        rows = self.spark.createDataFrame([(cutoff, *e, now) for e in events], JOURNAL_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/_journal")

    def report(self) -> DataFrame:
        """One row per refresh and step: how often it began, how it ended, and its result.

        ``result`` is, by step: keys applied, versions in the history, rows of all models, gate
        errors, failed reconcile checks. A step that is still to end has no status.
        """
        ended = F.col("event") != "started"
        return self.journal().groupBy("cutoff", "step").agg(
            F.count(F.when(~ended, 1)).cast("int").alias("starts"),
            F.max(F.when(ended, F.col("event"))).alias("status"),
            F.max("result").alias("result"),
        )

    def models(self, cutoff: datetime | None = None) -> warehouse_build.Build | None:
        """The newest finished build, or that of one refresh."""
        built = self.journal().filter((F.col("step") == "build") & (F.col("event") == "done"))
        built = built if cutoff is None else built.filter(F.col("cutoff") == F.lit(cutoff))
        newest = built.orderBy(F.col("cutoff").desc()).first()
        return newest and warehouse_build.Build(newest["location"], self.spark)

    # steps: each returns its result, whether it failed, and where it wrote what readers look for
    def _load(self, cutoff: datetime):
        if self.store.watermark() != cutoff:
            self.store.load(self.sources.change_logs, RunSchedule.single(cutoff), self.lookback)
        if not self.store.is_compact():  # all later steps read the tables, some of them several times
            self.store.rewrite()
        run = self.store.run_log().filter(F.col("watermark_to") == F.lit(cutoff)).select(F.explode("applied"))
        return run.agg(F.sum("value")).first()[0], False, None

    def _snapshot(self, cutoff: datetime):
        self.history.snapshot(self.sources.log("customers"), cutoff)
        return self.history.current().count(), False, None

    def _build(self, cutoff: datetime, fail_after: str | None = None):
        wh = self.warehouse()
        build = warehouse_build.write_models(wh, f"{self.root}/models/{uuid.uuid4().hex}", fail_after=fail_after)
        wh.release()
        return warehouse_build.row_counts(build).agg(F.sum("row_count")).first()[0], False, build.root

    def _check(self, cutoff: datetime):
        wh = self.warehouse()
        gate = warehouse_build.written_gate(self.models(cutoff), wh, warehouse_build.checked_tables(wh)).collect()
        wh.release()
        rows = self.spark.createDataFrame(gate, "check_name string, failures bigint, severity string, status string")
        rows.withColumn("cutoff", F.lit(cutoff)).coalesce(1).write.mode("append").parquet(f"{self.root}/_gate_runs")
        errors = next(r["failures"] for r in gate if r["check_name"] == "gate")
        return errors, errors > 0, None

    def _reconcile(self, cutoff: datetime):
        failed = self.audit(cutoff).filter(~F.col("ok") & (F.col("check_name") != "overall")).count()
        return failed, failed > 0, None

    def warehouse(self) -> Warehouse:
        """Models over the stored raw tables and history."""
        raws = {name: self.store.raw(name) for name in CHANGE_LOGS}
        current = {**raws, "category_translation": self.sources.log("category_translation")}
        return Warehouse(self.spark, current, history_table=self.history.current())

    def audit(self, cutoff: datetime, raw_only: bool = False) -> DataFrame:
        """Reconcile report on the stored raw tables and, unless ``raw_only``, the newest models."""
        build, totals = None if raw_only else self.models(), None
        if build is not None:
            facts = {name: build.read(name) for name in ("fct_orders", "fct_order_items", "fct_reviews")}
            totals = reconcile.reconcile_mart_totals({name: self.store.raw(name) for name in CHANGE_LOGS}, facts)
        return raw_audit.audit(self.store, self.sources.change_logs, cutoff, f"{self.root}/_reconcile_runs", totals)

    def run(self, cutoff: datetime, fail_after: str | None = None) -> bool:
        """Run or continue the refresh for ``cutoff``; returns whether every step passed.

        Refreshes go forward: one older than the newest in the journal is refused. A refresh
        that ended with a failed step stays so, and the next cutoff tries again.
        ``fail_after`` stops the build after a model, as an interruption would.
        """
        journal = self.journal().collect()
        if any(r["cutoff"] > cutoff for r in journal):
            raise ValueError(f"a refresh later than {cutoff} has begun")
        ended = {r["step"]: r["event"] for r in journal if r["cutoff"] == cutoff and r["event"] != "started"}
        for i, step in enumerate(STEPS):
            if ended.get(step) == "done":
                continue
            if step in ended:
                return False
            self._note(cutoff, (step, "started", None, None))
            options = {"fail_after": fail_after} if step == "build" else {}
            result, failed, location = getattr(self, f"_{step}")(cutoff, **options)
            skipped = [(later, "skipped", None, None) for later in STEPS[i + 1:]] if failed else []
            self._note(cutoff, (step, "failed" if failed else "done", result, location), *skipped)
            if failed:
                return False
        return True
