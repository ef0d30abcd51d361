"""Audit of the raw tables as they are stored, against the source they were loaded from.

Loads only ever see rows that change, so a raw row that was lost or altered in storage stays
that way unnoticed. The audit compares digests of key ranges on both sides and looks at
single keys only where these differ. An intact table costs one aggregate on each side.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.plans import reconcile
from agora.plans.load import RawStore
from agora.schemas import CHANGE_LOGS
from agora.session import checkpoint_root

#: Ranges of hashed keys that are compared as a whole. Their numbers are broadcast.
KEY_RANGES = 4096


class AuditFailed(Exception):
    """Raw tables differ from their source; the message lists the failed checks."""


def _range_of(key) -> F.Column:
    return F.pmod(F.xxhash64(*key), F.lit(KEY_RANGES))


def range_digests(rows: DataFrame, key, version: str) -> DataFrame:
    """Number of rows and an order-independent digest of their keys and versions, per key range."""
    digest = F.sum(F.xxhash64(*key, F.col(version).cast("timestamp_ntz")).cast("decimal(38,0)"))
    return rows.groupBy(_range_of(key).alias("key_range")).agg(F.count(F.lit(1)).alias("row_count"), digest.alias("digest"))


def unequal_ranges(source: DataFrame, stored: DataFrame, key) -> DataFrame:
    """Key ranges in which source state and stored raw rows are not the same keys in the same versions."""
    s = range_digests(source, key, "updated_at")
    r = range_digests(stored, key, "_src_updated_at").withColumnsRenamed({"row_count": "raw_count", "digest": "raw_digest"})
    same = (F.col("row_count") == F.col("raw_count")) & (F.col("digest") == F.col("raw_digest"))
    return s.join(r, "key_range", "full").filter(~F.coalesce(same, F.lit(False))).select("key_range")


def differences(log: DataFrame, stored: DataFrame, table: str, w: datetime) -> DataFrame:
    """Missing, stale and phantom keys of one stored raw table at watermark ``w``."""
    key = list(CHANGE_LOGS[table].key)
    checkpoint_root(log.sparkSession)
    # Digests need only each key's newest version, which an aggregate finds without sorting the log.
    newest = log.filter(F.col("committed_at") <= F.lit(w)).groupBy(*key).agg(F.max("updated_at").alias("updated_at"))
    ranges = unequal_ranges(newest, stored, key).checkpoint()
    within = lambda rows: rows.withColumn("key_range", _range_of(key)).join(F.broadcast(ranges), "key_range", "left_semi").drop("key_range")
    return reconcile.key_comparison(reconcile.source_state_at(within(log), key, w), within(stored), table, w)


def all_differences(store: RawStore, logs: dict[str, DataFrame], w: datetime) -> DataFrame:
    batches = store.committed_batches()
    parts = [differences(log, store.raw(name, batches), name, w) for name, log in logs.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def source_totals(store: RawStore, logs: dict[str, DataFrame], w: datetime) -> DataFrame:
    """Item revenue and payments of the source against the stored raw tables."""
    state = lambda name: reconcile.source_state_at(logs[name], CHANGE_LOGS[name].key, w)
    return reconcile.reconcile_source_totals(
        state("order_items"), store.raw("order_items"), state("order_payments"), store.raw("order_payments"), w
    )


def audit(store: RawStore, logs: dict[str, DataFrame], w: datetime, history_dir: str, mart_totals: DataFrame | None = None) -> DataFrame:
    """Report on the stored raw tables at watermark ``w``, appended to the history of reports.

    One row per check and ``overall``; see ``reconcile.reconcile_report``. The report is
    returned whether or not it failed: ``require_ok`` stops a job on a failed one.
    """
    totals = source_totals(store, logs, w)
    report = reconcile.reconcile_report(all_differences(store, logs, w), totals, mart_totals, list(logs)).checkpoint()
    reconcile.append_report(report, history_dir, w, datetime.now(timezone.utc).replace(tzinfo=None))
    return report


def require_ok(report: DataFrame) -> None:
    """Raise ``AuditFailed`` if any check of a report failed."""
    failed = report.filter(~F.col("ok") & (F.col("check_name") != "overall")).orderBy("check_name").collect()
    if failed:
        raise AuditFailed("; ".join(f"{r.check_name}: {r.source_value} against {r.target_value}" for r in failed))
