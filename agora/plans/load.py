"""Watermark-based incremental loading of change logs into raw tables.

A load run with cutoff ``C`` reads rows with ``committed_at <= C`` and
``W - lookback < updated_at <= C`` (``W`` is the previous watermark), keeps the newest
read version per key, and applies it only when its ``updated_at`` is strictly greater
than the raw row's. The lookback re-reads a window so that versions committed after the
watermark passed them are still picked up. Nothing is ever deleted.

Replay. For a regular schedule, the runs that read a version form the interval
``[first run whose cutoff >= max(updated_at, committed_at), 1 + cutoffs before
updated_at + lookback]``. That turns hundreds of runs into one set-based pass: per key,
versions are grouped by their first reading run, and a group is applied when its newest
version beats everything read earlier. The result equals running the runs one by one.

Storage (``RawStore``). Every attempt writes its applied rows under a fresh
``batch=<id>`` folder per table, then appends its run-log rows; readers only see batches
that the run log lists. A first load also stores the few rows that it read but did not
apply, marked as such. A failed attempt therefore leaves nothing visible, and its retry
applies the run exactly once. Watermarks are derived from the run log, so data and
watermark cannot disagree.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from agora.operators.versions import newest_per_key
from agora.plans.schedule import RunSchedule
from agora.schemas import CHANGE_LOGS, TableSpec
from agora.session import run_together

#: Watermark before the first run: everything earlier counts as already loaded.
EPOCH = datetime(1970, 1, 1)
#: Default lookback that catches late commits.
LOOKBACK = timedelta(minutes=10)
#: Rows of one hashed group of keys from which a change log counts as having a hot key, and the number of groups.
HOT_ROWS, KEY_GROUPS = 100_000, 65_536

RUN_LOG_SCHEMA = (
    "run_no int, run_id string, watermark_from timestamp_ntz, watermark_to timestamp_ntz, "
    "extracted map<string,bigint>, applied map<string,bigint>, started_at timestamp, finished_at timestamp"
)


def _us(delta: timedelta) -> int:
    return int(delta / timedelta(microseconds=1))


def read_intervals(
    log: DataFrame, schedule: RunSchedule, lookback: timedelta, watermark_from: datetime = EPOCH
) -> DataFrame:
    """Add ``_first_run`` and ``_last_run``: the runs of ``schedule`` that read each row.

    A row is read by no run when ``_first_run > _last_run`` (committed too late for the
    lookback, or changed after the last cutoff).
    """
    u = F.col("updated_at")
    reach = F.timestamp_add("MICROSECOND", F.lit(_us(lookback)), u)
    first = schedule.first_run_at_or_after(F.greatest(u, F.col("committed_at")))
    last = F.when(reach > F.lit(watermark_from), F.least(schedule.runs_before(reach) + 1, F.lit(schedule.count)))
    return log.withColumns({"_first_run": first, "_last_run": F.coalesce(last, F.lit(0)).cast("long")})


def _read_versions(log, schedule, lookback, watermark_from) -> DataFrame:
    """Versions some run reads. The literal bounds are implied by the interval test; they
    are stated so that Parquet skips row groups outside the batch's window."""
    last = F.lit(schedule.last)
    bounded = log.filter(
        (F.col("updated_at") > F.lit(watermark_from - lookback)) & (F.col("updated_at") <= last)
        & (F.col("committed_at") <= last)
    )
    ev = read_intervals(bounded, schedule, lookback, watermark_from)
    return ev.filter(F.col("_first_run") <= F.col("_last_run"))


def dealt_by_key(log: DataFrame, spec: TableSpec) -> DataFrame:
    """The change log dealt by key, so that one exchange serves both steps of ``windowed_reads``.

    A log in which one key may have very many rows stays as it is: its rows are then reduced
    before they are shuffled. Counting groups of hashed keys finds that out in one narrow scan.
    """
    groups = log.groupBy(F.pmod(F.xxhash64(*spec.key), F.lit(KEY_GROUPS)).alias("_keys")).agg(F.count(F.lit(1)).alias("n"))
    largest = groups.agg(F.max("n")).first()[0] or 0
    return log if largest > HOT_ROWS else log.repartition(*spec.key)


def windowed_reads(
    log: DataFrame,
    spec: TableSpec,
    schedule: RunSchedule,
    lookback: timedelta = LOOKBACK,
    watermark_from: datetime = EPOCH,
    prior: DataFrame | None = None,
    dealt: bool = False,
) -> DataFrame:
    """One row per (key, first reading run): the newest version that run reads first,
    the last run that reads any of them, and per-key window columns: the newest
    ``updated_at`` read by earlier runs (or held by ``prior``), the last of the runs that
    read earlier rows, and whether the version is the key's newest.

    Versions are first reduced per (key, first reading run) with a map-side combined
    aggregate, so a key with very many versions or copies shrinks to at most one row per
    run before it is shuffled; the per-key window then sorts only those rows. A log that is
    ``dealt`` by key has no such key. Its rows are sorted once, and the window picks the
    newest of each run as it passes.
    """
    key = list(spec.key)
    reads = _read_versions(log, schedule, lookback, watermark_from)
    payload = [c for c in spec.source_schema.fieldNames() if c not in key and c in log.columns]
    if not dealt:
        newest = F.max_by(F.struct(*payload), F.struct("updated_at", "committed_at"))
        groups = reads.groupBy(*key, "_first_run").agg(newest.alias("_top"), F.max("_last_run").alias("_last_run"))
        reads = groups.select(*key, "_first_run", "_last_run", "_top.*")
    # A run's newest version comes first, and is also read last. All rows before it are those of earlier runs.
    ordered = Window.partitionBy(*key).orderBy("_first_run", F.col("updated_at").desc(), F.col("committed_at").desc())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tops = reads.select(
        *key, "_first_run", "_last_run", *payload,
        F.lag("_first_run").over(ordered).alias("_run_before"),
        F.max("updated_at").over(before).alias("_seen"),
        F.max("_last_run").over(before).alias("_reach_before"),
        (F.col("updated_at") == F.max("updated_at").over(all_rows)).alias("_newest"),
    ).filter(F.col("_run_before").isNull() | (F.col("_run_before") != F.col("_first_run"))).drop("_run_before")
    if prior is None:
        return tops
    held = prior.select(*key, F.col("_src_updated_at").alias("_prior_u"))
    return tops.join(held, key, "left").withColumn("_seen", F.greatest("_seen", "_prior_u")).drop("_prior_u")


#: What ``read_rows`` tells of each row: whether its run applied it, whether it is the last applied row of
#: its key, and the first and last of the runs that read its key because of it alone.
READ_COLUMNS = {"_is_applied": "boolean", "_newest": "boolean", "_adds_from": "long", "_adds_to": "long"}


def read_rows(reads: DataFrame, spec: TableSpec, schedule: RunSchedule, batch_id: str = "replay") -> DataFrame:
    """Rows of ``windowed_reads`` with lineage and ``READ_COLUMNS``."""
    is_applied = F.col("_seen").isNull() | (F.col("updated_at") > F.col("_seen"))
    return reads.select(
        *[c for c in spec.column_names if c in reads.columns],
        F.col("created_at").alias("_src_created_at"),
        F.col("updated_at").alias("_src_updated_at"),
        schedule.cutoff_col(F.col("_first_run")).cast("timestamp").alias("_loaded_at"),
        F.concat(F.lit(f"{batch_id}-"), F.lpad(F.col("_first_run").cast("string"), 5, "0")).alias("_run_id"),
        F.col("_first_run").cast("int").alias("run_no"),
        is_applied.alias("_is_applied"),
        (is_applied & F.col("_newest")).alias("_newest"),
        F.greatest(F.col("_first_run"), F.col("_reach_before") + 1).alias("_adds_from"),
        F.col("_last_run").alias("_adds_to"),
    )


def run_counts(rows: DataFrame, spec: TableSpec, schedule: RunSchedule) -> DataFrame:
    """Per run, the distinct keys it read (``extracted``) and the rows it ``applied``, from ``read_rows``.

    The runs that read a key are added up from +1/-1 events over the (small) run axis.
    """
    events = rows.filter(F.col("_adds_from") <= F.col("_adds_to")).select(
        F.explode(F.array(F.struct(F.col("_adds_from").alias("run_no"), F.lit(1).alias("d")),
                          F.struct((F.col("_adds_to") + 1).alias("run_no"), F.lit(-1).alias("d")))).alias("e")
    ).groupBy(F.col("e.run_no").cast("int").alias("run_no")).agg(F.sum("e.d").alias("d"))
    runs = schedule.runs(rows.sparkSession).select("run_no")
    coverage = runs.join(events, "run_no", "left").withColumn(
        "extracted",
        F.coalesce(F.sum("d").over(Window.orderBy("run_no").rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).cast("long"),
    )
    applied_n = rows.filter("_is_applied").groupBy("run_no").agg(F.count(F.lit(1)).alias("applied"))
    return coverage.join(applied_n, "run_no", "left").select(
        "run_no", F.lit(spec.name).alias("table_name"), "extracted",
        F.coalesce("applied", F.lit(0)).cast("long").alias("applied"),
    )


def replay_outputs(
    reads: DataFrame, spec: TableSpec, schedule: RunSchedule, batch_id: str = "replay"
) -> tuple[DataFrame, DataFrame]:
    """Applied rows with lineage, and per-run ``extracted`` / ``applied`` counts."""
    rows = read_rows(reads, spec, schedule, batch_id)
    return rows.filter("_is_applied").drop(*READ_COLUMNS), run_counts(rows, spec, schedule)


def replay_table(
    log: DataFrame,
    spec: TableSpec,
    schedule: RunSchedule,
    lookback: timedelta = LOOKBACK,
    watermark_from: datetime = EPOCH,
    prior: DataFrame | None = None,
    batch_id: str = "replay",
) -> tuple[DataFrame, DataFrame]:
    """Outcome of the runs of ``schedule`` on one table.

    Returns ``(applied, per_run)``: the rows each run inserted or replaced, stamped with
    lineage (``run_no``, ``_run_id``, ``_loaded_at`` = the run's cutoff as UTC), and one
    row per run with ``extracted`` (distinct keys read) and ``applied`` counts. ``prior``
    is the raw table before the first run (key columns and ``_src_updated_at``).
    """
    reads = windowed_reads(log, spec, schedule, lookback, watermark_from, prior)
    return replay_outputs(reads, spec, schedule, batch_id)


def versions_of(log: DataFrame, applied: DataFrame, spec: TableSpec) -> DataFrame:
    """The change-log rows of the versions that ``applied`` names by key and ``_src_updated_at``."""
    named = applied.select(*[F.col(c).alias(f"_of_{c}") for c in spec.key], F.col("_src_updated_at").alias("_of_version"))
    same = F.col("updated_at") == F.col("_of_version")
    for c in spec.key:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return log.join(named, same, "left_semi")


def raw_state(applied: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw table from applied rows: per key, the last applied version."""
    return newest_per_key(applied, spec.key, version="_src_updated_at")


def replay_raw(
    logs: dict[str, DataFrame], schedule: RunSchedule, lookback: timedelta = LOOKBACK
) -> dict[str, DataFrame]:
    """Raw tables after the runs of ``schedule`` from an empty start, without writing."""
    return {
        name: raw_state(replay_table(logs[name], CHANGE_LOGS[name], schedule, lookback)[0], CHANGE_LOGS[name])
        for name in logs
    }


def run_log_rows(spark: SparkSession, per_run: DataFrame, schedule: RunSchedule, watermark_from: datetime, batch_id: str,
                 started_at: datetime, finished_at: datetime) -> DataFrame:
    """One run-log row per run, with per-table extracted and applied counts as maps."""
    maps = per_run.groupBy("run_no").agg(
        F.map_from_entries(F.collect_list(F.struct("table_name", "extracted"))).alias("extracted"),
        F.map_from_entries(F.collect_list(F.struct("table_name", "applied"))).alias("applied"),
    )
    runs = schedule.runs(spark)
    prev = schedule.cutoff_col(F.col("run_no") - 1)
    return runs.join(maps, "run_no", "left").select(
        F.col("run_no").cast("int"),
        F.concat(F.lit(f"{batch_id}-"), F.lpad(F.col("run_no").cast("string"), 5, "0")).alias("run_id"),
        F.when(F.col("run_no") == 1, F.lit(watermark_from)).otherwise(prev).alias("watermark_from"),
        F.col("cutoff").alias("watermark_to"),
        "extracted", "applied",
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.lit(finished_at).cast("timestamp").alias("finished_at"),
    )


def audit_rows(run_log: DataFrame) -> DataFrame:
    """Per run and table: watermark range, keys extracted and applied (from the run log)."""
    ex = run_log.select(
        "global_run_no", "watermark_from", "watermark_to", F.explode("extracted").alias("table_name", "extracted"), "applied"
    )
    return ex.select(
        F.col("global_run_no").alias("run_no"), "table_name", "watermark_from", "watermark_to", "extracted",
        F.col("applied")[F.col("table_name")].alias("applied"),
    )


class LoadFailed(RuntimeError):
    """Raised when a load attempt is stopped on purpose (``fail_after``) or by an error."""


@dataclass
class LoadResult:
    batch_id: str
    runs: int
    watermark_from: datetime
    watermark_to: datetime


#: Begin of the ids of batches that hold one row per key: snapshots, and loads of a single run.
SNAPSHOT_PREFIX, SINGLE_PREFIX = "snapshot-", "single-"
#: Begin of the ids of first loads, whose rows tell whether they are the newest of their key.
MARKED_PREFIX = "first-"
#: Holds for stored rows that a run applied. Batches without ``READ_COLUMNS`` have no others.
IS_APPLIED = "coalesce(_is_applied, true)"
SNAPSHOT_SCHEMA = "batch string, replaces array<string>, written_at timestamp_ntz"


def _stored_schema(name: str) -> StructType:
    """Columns of a table's stored batches; those that a batch lacks are NULL."""
    schema = CHANGE_LOGS[name].raw_schema.add("run_no", IntegerType())
    for column, kind in READ_COLUMNS.items():
        schema = schema.add(column, kind)
    return schema


class RawStore:
    """Raw tables and the run log under one root folder (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    @property
    def _log_dir(self) -> str:
        return f"{self.root}/_el_runs"

    def run_log(self) -> DataFrame:
        """Committed runs in load order, numbered from 1 across batches (``global_run_no``)."""
        try:
            log = self.spark.read.parquet(self._log_dir)
        except AnalysisException:
            log = self.spark.createDataFrame([], RUN_LOG_SCHEMA + ", batch string")
        w = Window.orderBy("watermark_to")
        return log.withColumn("global_run_no", F.row_number().over(w).cast("int"))

    def delta(self, name: str, batch_id: str) -> DataFrame:
        """Rows that one committed batch applied to a table."""
        return self._read_by(name, batch_id).filter(IS_APPLIED).drop(*READ_COLUMNS)

    def _read_by(self, name: str, batch_id: str) -> DataFrame:
        """Every stored row of one batch; only first loads also store rows that were read and not applied."""
        return self.spark.read.schema(_stored_schema(name)).parquet(f"{self._table_dir(name)}/batch={batch_id}")

    def committed_batches(self) -> list[str]:
        """Batches that make up the raw tables: committed loads and snapshots that no later snapshot replaces."""
        snapshots = self.snapshots().select("batch", "replaces").collect()
        found = {r["batch"] for r in self.run_log().select("batch").distinct().collect()} | {r["batch"] for r in snapshots}
        return sorted(found.difference(*(r["replaces"] for r in snapshots)))

    def snapshots(self) -> DataFrame:
        """Written snapshots, each with the batches it replaces."""
        try:
            return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{self.root}/_snapshots")
        except AnalysisException:
            return self.spark.createDataFrame([], SNAPSHOT_SCHEMA)

    def is_compact(self, batches: list[str] | None = None) -> bool:
        """Whether the raw tables are one batch that holds one row per key."""
        batches = self.committed_batches() if batches is None else batches
        return len(batches) == 1 and batches[0].startswith((SNAPSHOT_PREFIX, SINGLE_PREFIX))

    def rewrite(self, edit: Callable[[str, DataFrame], DataFrame] | None = None, fail_after: str | None = None) -> str:
        """Store the newest version of every key as one snapshot batch, read instead of all batches so far.

        Without ``edit`` this compacts the tables and changes none of their rows. With it, the
        rows that ``edit(table_name, rows)`` returns take their place, for corrections and
        erasures. Readers see the snapshot only when all tables are written; a failed attempt
        leaves files that nobody reads. The run log and the watermark stay. ``fail_after``
        stops after a table, as in ``load``. Returns the snapshot's batch id.
        """
        batches, batch_id = self.committed_batches(), f"{SNAPSHOT_PREFIX}{uuid.uuid4().hex[:16]}"

        def write_table(name: str) -> None:
            rows = self.raw(name, batches)
            rows = rows if edit is None else raw_state(edit(name, rows), CHANGE_LOGS[name])
            rows.withColumn("run_no", F.lit(None).cast("int")).write.mode("errorifexists").parquet(f"{self._table_dir(name)}/batch={batch_id}")

        names = list(CHANGE_LOGS)
        if fail_after in names:
            run_together(self.spark, write_table, names[: names.index(fail_after) + 1])
            raise LoadFailed(f"stopped after writing {fail_after}")
        run_together(self.spark, write_table, names)
        written_at = datetime.now(timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(batch_id, batches, written_at)], SNAPSHOT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_snapshots")
        return batch_id

    def watermark(self) -> datetime | None:
        row = self.run_log().agg(F.max("watermark_to").alias("w")).first()
        return row["w"] if row else None

    def watermarks(self) -> DataFrame:
        """``_watermarks``: per table, the cutoff of the last committed run."""
        log = self.run_log()
        per_table = log.select(F.explode(F.map_keys("extracted")).alias("table_name"), "watermark_to", "finished_at")
        return per_table.groupBy("table_name").agg(
            F.max("watermark_to").alias("watermark"), F.max("finished_at").alias("updated_at")
        )

    def raw(self, name: str, batches: list[str] | None = None) -> DataFrame:
        """The raw table: newest applied version per key among committed batches.

        Compact tables are read as they are, and those of a first load by its marks, without a shuffle.
        """
        batches = self.committed_batches() if batches is None else batches
        rows = self._applied(name, batches)
        if len(batches) == 1 and batches[0].startswith(MARKED_PREFIX):
            rows = rows.filter("_newest")
        elif not self.is_compact(batches):
            rows = raw_state(rows, CHANGE_LOGS[name])
        return rows.drop("run_no", *READ_COLUMNS, "batch")

    def _applied(self, name: str, batches: list[str]) -> DataFrame:
        """Every row that the given batches applied to a table."""
        schema = _stored_schema(name).add("batch", StringType())
        try:
            rows = self.spark.read.schema(schema).parquet(self._table_dir(name))
        except AnalysisException:
            rows = self.spark.createDataFrame([], schema)
        return rows.filter(F.col("batch").isin(batches)).filter(IS_APPLIED) if batches else rows.limit(0)

    def _held_versions(self, name: str, batches: list[str]) -> DataFrame:
        """Key and version of every raw row, without sorting the rows themselves."""
        return self._applied(name, batches).groupBy(*CHANGE_LOGS[name].key).agg(F.max("_src_updated_at").alias("_src_updated_at"))

    def raws(self) -> dict[str, DataFrame]:
        """All raw tables as of now."""
        batches = self.committed_batches()
        return {name: self.raw(name, batches) for name in CHANGE_LOGS}

    def load(
        self,
        logs: dict[str, DataFrame],
        schedule: RunSchedule,
        lookback: timedelta = LOOKBACK,
        batch_id: str | None = None,
        fail_after: str | None = None,
        clock=None,
    ) -> LoadResult:
        """Run every cutoff of ``schedule`` on all tables as one all-or-nothing batch.

        Refuses a schedule that does not start after the current watermark. With
        ``fail_after`` set to a table name the attempt stops right after writing that
        table, before the run log is appended (used to prove retry safety).
        """
        clock = clock or (lambda: datetime.now(timezone.utc).replace(tzinfo=None))
        started = clock()
        batches = self.committed_batches()
        prefix = SINGLE_PREFIX if schedule.count == 1 else "" if batches else MARKED_PREFIX
        batch_id = batch_id or prefix + uuid.uuid4().hex[:16]
        w = self.watermark() if batches else None
        w_from = w or EPOCH
        if w is not None and schedule.first <= w:
            raise LoadFailed(f"cutoff {schedule.first} is not after the watermark {w}")

        # A lookback longer than the new span reads mostly versions that raw holds already.
        rereads = bool(batches) and lookback > schedule.last - w_from

        def load_table(name: str) -> list[tuple]:
            spec = CHANGE_LOGS[name]
            prior = self._held_versions(name, batches) if batches else None
            log = logs[name].select(*spec.key, "created_at", "updated_at", "committed_at") if rereads else logs[name]
            by_key = dealt_by_key(log, spec) if rereads or not batches else log
            reads = windowed_reads(by_key, spec, schedule, lookback, w_from, prior, dealt=by_key is not log)
            if not batches:
                # Nearly every row is applied: all are stored, and the runs are counted from a few stored columns.
                read_rows(reads, spec, schedule, batch_id).write.mode("errorifexists").parquet(f"{self._table_dir(name)}/batch={batch_id}")
                return [tuple(r) for r in run_counts(self._read_by(name, batch_id), spec, schedule).collect()]
            reads = reads.persist(StorageLevel.MEMORY_AND_DISK)
            applied, per_run = replay_outputs(reads, spec, schedule, batch_id)
            if rereads:
                # Keys and times tell what is new. Only those versions are read whole, and once
                # they are counted, Spark knows whether they are few enough to broadcast.
                new = applied.select(*spec.key, "_src_updated_at").persist(StorageLevel.MEMORY_AND_DISK)
                new.count()
                whole = windowed_reads(versions_of(logs[name], new, spec), spec, schedule, lookback, w_from)
                applied = replay_outputs(whole, spec, schedule, batch_id)[0]
            applied.write.mode("errorifexists").parquet(f"{self._table_dir(name)}/batch={batch_id}")
            # One small row per run: the counts are collected while the reads are cached.
            counts = [tuple(r) for r in per_run.collect()]
            if rereads:
                new.unpersist()
            reads.unpersist()
            return counts

        names = list(logs)
        if fail_after in names:
            run_together(self.spark, load_table, names[: names.index(fail_after) + 1])
            raise LoadFailed(f"stopped after writing {fail_after}")
        counts = [row for rows in run_together(self.spark, load_table, names) for row in rows]
        stacked = self.spark.createDataFrame(counts, "run_no int, table_name string, extracted bigint, applied bigint")
        log_rows = run_log_rows(self.spark, stacked, schedule, w_from, batch_id, started, clock())
        log_rows.coalesce(1).write.mode("errorifexists").parquet(f"{self._log_dir}/batch={batch_id}")
        return LoadResult(batch_id, schedule.count, w_from, schedule.last)


def single_run_counts(
    log: DataFrame, spec: TableSpec, raw: DataFrame, cutoff: datetime, watermark: datetime, lookback: timedelta
) -> DataFrame:
    """Keys one run would extract and apply against an existing raw table."""
    reads = log.filter(
        (F.col("committed_at") <= F.lit(cutoff))
        & (F.col("updated_at") > F.lit(watermark - lookback))
        & (F.col("updated_at") <= F.lit(cutoff))
    )
    newest = newest_per_key(reads, spec.key, tiebreak=[F.col("committed_at").desc()])
    r = raw.select(*spec.key, F.col("_src_updated_at").alias("_raw_u"))
    j = newest.join(r, list(spec.key), "left")
    return j.agg(
        F.count(F.lit(1)).alias("extracted"),
        F.count(F.when(F.col("_raw_u").isNull() | (F.col("updated_at") > F.col("_raw_u")), 1)).alias("applied"),
    ).select(F.lit(spec.name).alias("table_name"), "extracted", "applied")


def late_commit_versions(
    log: DataFrame, spec: TableSpec, schedule: RunSchedule, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Versions that runs read with ``lookback`` but not without it (late commits)."""
    from agora.functions import key_text

    with_lb = read_intervals(log, schedule, lookback).select(
        *spec.key, "updated_at", "committed_at", (F.col("_first_run") <= F.col("_last_run")).alias("_with")
    )
    no_lb = read_intervals(with_lb, schedule, timedelta(0)).withColumn(
        "_without", F.col("_first_run") <= F.col("_last_run")
    )
    versions = no_lb.groupBy(*spec.key, "updated_at").agg(
        F.max(F.col("_with").cast("int")).alias("_w"), F.max(F.col("_without").cast("int")).alias("_wo"),
        F.min("committed_at").alias("committed_at"),
    )
    lost = versions.filter((F.col("_w") == 1) & (F.col("_wo") == 0))
    return lost.select(
        F.lit(spec.name).alias("table_name"),
        key_text(*spec.key).alias("key_text"),
        "updated_at", "committed_at",
        F.timestamp_diff("SECOND", F.col("updated_at"), F.col("committed_at")).alias("commit_lag_seconds"),
    )
