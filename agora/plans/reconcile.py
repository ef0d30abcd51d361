"""Reconciliation of raw tables against the source, and of facts against raw.

Source and raw are compared key by key with one full outer join per table, so the
whole comparison is distributed; only the per-check totals reach the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from agora.functions import key_text
from agora.operators.scalars import side_by_side
from agora.operators.versions import newest_per_key
from agora.schemas import CHANGE_LOGS

VALUE = DecimalType(22, 2)


def source_state_at(log: DataFrame, key, w: datetime) -> DataFrame:
    """The source at watermark ``w``: newest version per key among rows committed by ``w``."""
    return newest_per_key(log.filter(F.col("committed_at") <= F.lit(w)), key, tiebreak=[F.col("committed_at").desc()])


def key_comparison(source_state: DataFrame, raw: DataFrame, table: str, w: datetime) -> DataFrame:
    """Per key on either side: ``kind`` is ``missing``, ``stale``, ``phantom`` or NULL (equal)."""
    spec = CHANGE_LOGS[table]
    key = list(spec.key)
    s = source_state.select(*key, F.col("created_at").alias("_s_created"), F.col("updated_at").alias("_s_updated"),
                            F.lit(True).alias("_in_source"))
    r = raw.select(*key, F.col("_src_updated_at").alias("_r_updated"), F.lit(True).alias("_in_raw"))
    j = s.join(r, key, "full")
    in_s, in_r = F.coalesce("_in_source", F.lit(False)), F.coalesce("_in_raw", F.lit(False))
    kind = (
        F.when(in_s & ~in_r & (F.col("_s_created") <= F.lit(w)), "missing")
        .when(in_s & in_r & (F.col("_s_updated") <= F.lit(w)) & (F.col("_s_updated") != F.col("_r_updated")), "stale")
        .when(~in_s & in_r, "phantom")
    )
    return j.select(
        F.lit(table).alias("table_name"), key_text(*key).alias("key_text"), kind.alias("kind"),
        F.col("_s_created").alias("created_at"), F.col("_s_updated").alias("source_updated_at"),
        F.col("_r_updated").alias("raw_updated_at"),
    ).filter(F.col("kind").isNotNull())


def compare_all(logs: dict[str, DataFrame], raws: dict[str, DataFrame], w: datetime) -> DataFrame:
    parts = [
        key_comparison(source_state_at(logs[t], CHANGE_LOGS[t].key, w), raws[t], t, w) for t in logs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_missing(diffs: DataFrame) -> DataFrame:
    return diffs.filter(F.col("kind") == "missing").select("table_name", "key_text", "created_at")


def reconcile_stale(diffs: DataFrame) -> DataFrame:
    return diffs.filter(F.col("kind") == "stale").select("table_name", "key_text", "source_updated_at", "raw_updated_at")


def reconcile_phantom(diffs: DataFrame) -> DataFrame:
    return diffs.filter(F.col("kind") == "phantom").select("table_name", "key_text")


def _zero_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(VALUE)


def _check_row(name: str, source: DataFrame, target: DataFrame) -> DataFrame:
    j = side_by_side(source.select(F.col("v").alias("source_value")), target.select(F.col("v").alias("target_value")))
    return j.select(
        F.lit(name).alias("check_name"), "source_value", "target_value",
        F.coalesce(F.col("source_value") == F.col("target_value"), F.lit(False)).alias("ok"),
    )


def reconcile_source_totals(source_items, raw_items, source_payments, raw_payments, w: datetime) -> DataFrame:
    """Item revenue and payments in the source (created by ``w``) against raw, exactly."""
    s_i = source_items.filter(F.col("created_at") <= F.lit(w)).agg(_zero_sum(F.col("price") + F.col("freight_value")).alias("v"))
    r_i = raw_items.filter(F.col("_src_created_at") <= F.lit(w)).agg(_zero_sum(F.col("price") + F.col("freight_value")).alias("v"))
    s_p = source_payments.filter(F.col("created_at") <= F.lit(w)).agg(_zero_sum("payment_value").alias("v"))
    r_p = raw_payments.filter(F.col("_src_created_at") <= F.lit(w)).agg(_zero_sum("payment_value").alias("v"))
    return _check_row("item_revenue", s_i, r_i).unionByName(_check_row("payment_value", s_p, r_p))


def reconcile_mart_totals(raws: dict[str, DataFrame], models: dict[str, DataFrame]) -> DataFrame:
    """Raw against built facts: counts, revenue, payments, and items against orders.

    Each table is aggregated once, whatever the number of checks that read it.
    """
    count = lambda name: F.count(F.lit(1)).cast(VALUE).alias(name)
    total = lambda c, name: _zero_sum(c).alias(name)
    sums = side_by_side(
        raws["order_headers"].agg(count("raw_orders")),
        raws["order_items"].agg(count("raw_items"), total(F.col("price") + F.col("freight_value"), "raw_revenue")),
        raws["order_payments"].agg(total("payment_value", "raw_payments")),
        raws["order_reviews"].agg(count("raw_reviews")),
        models["fct_orders"].agg(count("orders"), total("gross_revenue", "revenue"), total("payment_value", "payments")),
        models["fct_order_items"].agg(count("items"), total("item_revenue", "item_revenue")),
        models["fct_reviews"].agg(count("reviews")),
    )
    checks = [
        ("orders", "raw_orders", "orders"), ("items", "raw_items", "items"), ("reviews", "raw_reviews", "reviews"),
        ("revenue", "raw_revenue", "revenue"), ("payments", "raw_payments", "payments"), ("item_vs_order_revenue", "item_revenue", "revenue"),
    ]
    rows = [
        F.struct(F.lit(name).alias("check_name"), F.col(s).alias("source_value"), F.col(t).alias("target_value"), (F.col(s) == F.col(t)).alias("ok"))
        for name, s, t in checks
    ]
    return sums.select(F.inline(F.array(*rows)))


def reconcile_report(diffs: DataFrame, source_totals: DataFrame, mart_totals: DataFrame | None, tables) -> DataFrame:
    """Missing, stale and phantom counts per table, source totals, mart totals if given, and ``overall``."""
    spark = diffs.sparkSession
    grid = spark.createDataFrame(
        [(t, k, f"{t}.{k}", i * 3 + j) for i, t in enumerate(tables) for j, k in enumerate(("missing", "stale", "phantom"))],
        "table_name string, kind string, check_name string, _pos int",
    )
    counts = diffs.groupBy("table_name", "kind").agg(F.count(F.lit(1)).alias("_n"))
    per_key = grid.join(counts, ["table_name", "kind"], "left").select(
        "check_name", F.coalesce("_n", F.lit(0)).cast(VALUE).alias("source_value"), F.lit(0).cast(VALUE).alias("target_value"),
    ).withColumn("ok", F.col("source_value") == F.col("target_value"))
    body = per_key.unionByName(source_totals)
    if mart_totals is not None:
        body = body.unionByName(mart_totals)
    overall = body.agg(F.min(F.col("ok").cast("int")).alias("_ok")).select(
        F.lit("overall").alias("check_name"), F.lit(None).cast(VALUE).alias("source_value"),
        F.lit(None).cast(VALUE).alias("target_value"), (F.col("_ok") == 1).alias("ok"),
    )
    return body.unionByName(overall)


def append_report(report: DataFrame, history_dir: str, w: datetime, run_at: datetime) -> DataFrame:
    """Append one ``_reconcile_runs`` row (watermark, run time, overall flag, checks)."""
    row = report.agg(
        F.max(F.when(F.col("check_name") == "overall", F.col("ok").cast("int"))).alias("_ok"),
        F.collect_list(F.struct("check_name", "source_value", "target_value", "ok")).alias("checks"),
    ).select(
        F.lit(run_at).cast("timestamp").alias("run_at"), F.lit(w).alias("watermark"), (F.col("_ok") == 1).alias("ok"), "checks"
    )
    row.coalesce(1).write.mode("append").parquet(history_dir)
    return row

