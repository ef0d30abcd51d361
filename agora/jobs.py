"""Entry points: one function per report, check or pipeline job, taking ``(spark, source_dir)``.

``source_dir`` is the folder holding the source tables as ``<name>.parquet``. Each entry
reads the tables it needs with their declared schemas, builds the models it depends on,
and returns the resulting DataFrame lazily (jobs that write tables write them under the
session's checkpoint folder and return what they wrote).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.scalars import side_by_side
from agora.plans import (
    change_log, dashboards, facts, fingerprint, history, incremental, load, mart_feed, marts, measures, quality, raw_audit, reconcile, reports,
    restatement, sellers, temporal, track_record, warehouse_build,
)
from agora.plans.history_store import HistoryStore
from agora.plans.load import LOOKBACK, RawStore
from agora.plans.schedule import RunSchedule
from agora.plans.scheduled_refresh import Refresh
from agora.plans import fulfilment
from agora.plans.warehouse import DAILY_RUNS, Warehouse
from agora.schemas import CHANGE_LOGS, ORDER_HEADERS, ORDER_ITEMS, TABLES
from agora.session import checkpoint_root, run_together, work_dir
from agora.sources import conform, csv_io, sample
from agora.sources.changelog import SourceSet, table_path
from agora.streaming import refresh, upsert

#: Last daily cutoff, the watermark that reconciliation compares against.
LAST_CUTOFF = DAILY_RUNS.last


#: Kept by reports that read the seller mart several times.
SELLER_MART = ("mart_seller_monthly",)


def _wh(spark: SparkSession, source_dir: str, persist: bool | tuple[str, ...] = False) -> Warehouse:
    return Warehouse.from_sources(SourceSet(spark, source_dir), persist=persist)


def _src(spark: SparkSession, source_dir: str) -> SourceSet:
    return SourceSet(spark, source_dir)


# ---- dashboard cards --------------------------------------------------------------------

def total_revenue(spark, source_dir) -> DataFrame:
    return dashboards.total_revenue(_wh(spark, source_dir).orders("items"))


def order_count(spark, source_dir) -> DataFrame:
    return dashboards.order_count(_wh(spark, source_dir).orders())


def avg_order_value_with_items(spark, source_dir) -> DataFrame:
    return dashboards.avg_order_value_with_items(_wh(spark, source_dir).orders("items"))


def repeat_customer_share(spark, source_dir) -> DataFrame:
    return dashboards.repeat_customer_share(_wh(spark, source_dir).orders("sequence"))


def revenue_by_month(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir)
    return dashboards.revenue_by_month(wh.orders("items"), wh.dim_date)


def top_categories(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir)
    return dashboards.top_categories(wh.fct_order_items, wh.dim_product)


def revenue_by_state(spark, source_dir) -> DataFrame:
    return dashboards.revenue_by_state(_wh(spark, source_dir).orders("items", "address"))


def payment_mix(spark, source_dir) -> DataFrame:
    return dashboards.payment_mix(_wh(spark, source_dir).fct_payments)


def cohort_matrix(spark, source_dir) -> DataFrame:
    return dashboards.cohort_matrix(_wh(spark, source_dir).mart_customer_cohorts)


def retention_curve(spark, source_dir) -> DataFrame:
    return dashboards.retention_curve(_wh(spark, source_dir).mart_customer_cohorts)


def multi_order_customers(spark, source_dir) -> DataFrame:
    return dashboards.multi_order_customers(_wh(spark, source_dir).orders())


def late_rate_by_month(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir)
    return dashboards.late_rate_by_month(wh.orders(), wh.dim_date)


def review_score_by_delay(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir)
    return dashboards.review_score_by_delay(wh.orders(), wh.fct_reviews)


def late_delivery_pct(spark, source_dir) -> DataFrame:
    return dashboards.late_delivery_pct(_wh(spark, source_dir).orders())


def median_delivery_days(spark, source_dir) -> DataFrame:
    return dashboards.median_delivery_days(_wh(spark, source_dir).orders())


def late_rate_by_state(spark, source_dir) -> DataFrame:
    return dashboards.late_rate_by_state(_wh(spark, source_dir).orders("address"))


def approx_delivery_quantiles(spark, source_dir) -> DataFrame:
    return dashboards.approx_delivery_quantiles(_wh(spark, source_dir).orders())


def approx_active_customers(spark, source_dir) -> DataFrame:
    return dashboards.approx_active_customers(_wh(spark, source_dir).orders("address"))


# ---- models -----------------------------------------------------------------------------

def order_rollup(spark, source_dir) -> DataFrame:
    s = _src(spark, source_dir)
    return facts.order_rollup(s.current("order_headers"), s.current("order_items"), s.current("order_payments"))


def customer_order_sequence(spark, source_dir) -> DataFrame:
    return facts.customer_order_sequence(_src(spark, source_dir).current("order_headers"))


def delivery_metrics(spark, source_dir) -> DataFrame:
    return facts.delivery_metrics(_src(spark, source_dir).current("order_headers"))


def point_in_time_join(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir)
    return facts.point_in_time_join(wh.stg_orders, wh.dim_customer)


def fct_orders(spark, source_dir) -> DataFrame:
    return _wh(spark, source_dir).fct_orders.drop("_loaded_at")


def fct_order_items(spark, source_dir) -> DataFrame:
    return _wh(spark, source_dir).fct_order_items.drop("_loaded_at")


def fct_payments(spark, source_dir) -> DataFrame:
    return _wh(spark, source_dir).fct_payments.drop("_loaded_at")


def fct_reviews(spark, source_dir) -> DataFrame:
    return _wh(spark, source_dir).fct_reviews.drop("_loaded_at")


def mart_seller_monthly(spark, source_dir) -> DataFrame:
    return _wh(spark, source_dir).mart_seller_monthly


def mart_customer_cohorts(spark, source_dir) -> DataFrame:
    return _wh(spark, source_dir).mart_customer_cohorts


def stg_products(spark, source_dir) -> DataFrame:
    return _wh(spark, source_dir).stg_products


def stg_reviews(spark, source_dir) -> DataFrame:
    return _wh(spark, source_dir).stg_reviews


def stg_sellers(spark, source_dir) -> DataFrame:
    return _wh(spark, source_dir).stg_sellers


def scd2_snapshot(spark, source_dir) -> DataFrame:
    """The stored address history: earlier daily runs filled in at once, the last one run on top."""
    customers = _src(spark, source_dir).log("customers")
    store = HistoryStore(spark, work_dir(spark, "history"))
    store.backfill(customers, RunSchedule.daily(DAILY_RUNS.first, LAST_CUTOFF - timedelta(days=1)))
    store.snapshot(customers, LAST_CUTOFF)
    return store.current()


def dim_customer(spark, source_dir) -> DataFrame:
    return _wh(spark, source_dir).dim_customer


def dim_product(spark, source_dir) -> DataFrame:
    return _wh(spark, source_dir).dim_product


def dim_seller(spark, source_dir) -> DataFrame:
    return _wh(spark, source_dir).dim_seller


def address_versions(spark, source_dir) -> DataFrame:
    return history.address_versions(_src(spark, source_dir).log("customers"))


def customer_state_as_of(spark, source_dir, t: datetime = datetime(2018, 1, 1)) -> DataFrame:
    return history.customer_state_as_of(history.address_versions(_src(spark, source_dir).log("customers")), t)


def scd2_capture_stats(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir)
    true_v = history.address_versions(wh.customers_log)
    t = true_v.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("true_changes"),
        F.count(F.when(F.col("n") > 1, 1)).alias("people_with_true_history"),
    )
    c = wh.dim_customer.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("captured_changes"),
        F.count(F.when(F.col("n") > 1, 1)).alias("people_with_captured_history"),
    )
    return side_by_side(t, c).select(
        "true_changes", "captured_changes", "people_with_true_history", "people_with_captured_history"
    )


# ---- measures ---------------------------------------------------------------------------

def order_kpis_by_month(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir)
    return measures.order_kpis_by_month(wh.orders("items", "sequence"), wh.fct_order_items)


def item_revenue_by_customer_state(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir)
    return measures.item_revenue_by_customer_state(wh.orders("address"), wh.fct_order_items)


def repeat_customer_pct(spark, source_dir) -> DataFrame:
    return measures.repeat_customer_pct(_wh(spark, source_dir).orders())


def revenue_pct_of_total(spark, source_dir) -> DataFrame:
    return measures.revenue_pct_of_total(_wh(spark, source_dir).orders("items", "address"))


def last_order_date(spark, source_dir) -> DataFrame:
    return measures.last_order_date(_src(spark, source_dir).current("order_headers"))


def sales_trend_table(spark, source_dir) -> DataFrame:
    return measures.sales_trend_table(spark, _wh(spark, source_dir).orders("items"))


def delivery_kpis_by_month(spark, source_dir) -> DataFrame:
    return measures.delivery_kpis_by_month(_wh(spark, source_dir).orders())


def review_kpis_by_month(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir)
    return measures.review_kpis_by_month(wh.fct_reviews, wh.orders())


def payment_kpis_by_month(spark, source_dir) -> DataFrame:
    return measures.payment_kpis_by_month(_wh(spark, source_dir).fct_payments)


# ---- reports ----------------------------------------------------------------------------

def sliced_kpis(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.sliced_kpis(wh.orders("items", "address"), wh.fct_reviews, year=2018, state="SP")


def top_n_by_measure(spark, source_dir) -> DataFrame:
    return reports.top_n_by_measure(_wh(spark, source_dir).orders("items", "address"), year=2017, n=5)


def delivery_breakdown(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.delivery_breakdown(wh.orders("address"), wh.fct_reviews)


def cohort_triangle(spark, source_dir) -> DataFrame:
    return reports.cohort_triangle(_wh(spark, source_dir).mart_customer_cohorts)


def seller_leaderboard(spark, source_dir) -> DataFrame:
    return sellers.seller_leaderboard(_wh(spark, source_dir, persist=SELLER_MART).mart_seller_monthly)


def seller_revenue_rank(spark, source_dir) -> DataFrame:
    return sellers.seller_revenue_rank(_wh(spark, source_dir, persist=SELLER_MART).mart_seller_monthly, year=2018)


def seller_drill_through(spark, source_dir) -> DataFrame:
    return sellers.seller_drill_through(_wh(spark, source_dir, persist=SELLER_MART).mart_seller_monthly)


def seller_region_view(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir)
    return sellers.seller_region_view(wh.dim_seller, wh.mart_seller_monthly, wh.fct_order_items, wh.orders("items"))


def seller_monthly_enriched(spark, source_dir) -> DataFrame:
    return sellers.seller_monthly_enriched(_wh(spark, source_dir).mart_seller_monthly)


def selected_seller_label(spark, source_dir) -> DataFrame:
    return sellers.selected_seller_label(_wh(spark, source_dir).mart_seller_monthly)


def report_total_check(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir)
    return sellers.report_total_check(wh.mart_seller_monthly, wh.orders("items"))


def seller_totals(spark, source_dir) -> DataFrame:
    return sellers.seller_totals(_wh(spark, source_dir).mart_seller_monthly)


def state_month_pivot(spark, source_dir) -> DataFrame:
    return sellers.state_month_pivot(_wh(spark, source_dir).mart_seller_monthly)


def top_sellers(spark, source_dir) -> DataFrame:
    return sellers.top_sellers(sellers.seller_totals(_wh(spark, source_dir).mart_seller_monthly))


def late_by_seller_state(spark, source_dir) -> DataFrame:
    return sellers.late_by_seller_state(_wh(spark, source_dir).mart_seller_monthly)


def seller_scorecard(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir, persist=SELLER_MART)
    return sellers.seller_scorecard(sellers.seller_totals(wh.mart_seller_monthly), wh.dim_seller)


def seller_trend_dense(spark, source_dir) -> DataFrame:
    return sellers.seller_trend_dense(_wh(spark, source_dir, persist=SELLER_MART).mart_seller_monthly)


def seller_risk_flags(spark, source_dir) -> DataFrame:
    return sellers.seller_risk_flags(sellers.seller_totals(_wh(spark, source_dir).mart_seller_monthly))


# ---- checks -----------------------------------------------------------------------------

def _check_models(wh: Warehouse) -> dict[str, DataFrame]:
    m = wh.models()
    m.update(
        stg_orders=wh.stg_orders, stg_order_items=wh.stg_order_items, stg_payments=wh.stg_payments,
        stg_reviews=wh.stg_reviews, stg_products=wh.stg_products, stg_sellers=wh.stg_sellers,
    )
    return m


def _current_tables(s: SourceSet) -> dict[str, DataFrame]:
    return {n: s.current(n) for n in ("order_headers", "order_items", "order_payments", "order_reviews", "products", "sellers")}


def check_not_null(spark, source_dir) -> DataFrame:
    return quality.check_not_null(_check_models(_wh(spark, source_dir)))


def check_unique(spark, source_dir) -> DataFrame:
    return quality.check_unique(_check_models(_wh(spark, source_dir)))


def check_accepted_values(spark, source_dir) -> DataFrame:
    return quality.check_accepted_values(_check_models(_wh(spark, source_dir)))


def check_relationships(spark, source_dir) -> DataFrame:
    return quality.check_relationships(_current_tables(_src(spark, source_dir)))


def check_non_negative(spark, source_dir) -> DataFrame:
    return quality.check_non_negative(_check_models(_wh(spark, source_dir)))


def check_between(spark, source_dir) -> DataFrame:
    return quality.check_between(_check_models(_wh(spark, source_dir)))


def check_unique_combination(spark, source_dir) -> DataFrame:
    return quality.check_unique_combination(_check_models(_wh(spark, source_dir)))


def check_cohort_starts_full(spark, source_dir) -> DataFrame:
    return quality.check_cohort_starts_full(_wh(spark, source_dir).mart_customer_cohorts)


def check_delivered_has_date(spark, source_dir) -> DataFrame:
    return quality.check_delivered_has_date(_src(spark, source_dir).current("order_headers"))


def check_item_status_matches(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.check_item_status_matches(wh.fct_order_items, wh.orders())


def check_one_current_version(spark, source_dir) -> DataFrame:
    return quality.check_one_current_version(_wh(spark, source_dir).dim_customer)


def check_lifecycle_order(spark, source_dir) -> DataFrame:
    return quality.check_lifecycle_order(_src(spark, source_dir).current("order_headers"))


def check_revenue_equals_items(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.check_revenue_equals_items(wh.orders("items"), wh.fct_order_items)


def check_review_after_purchase(spark, source_dir) -> DataFrame:
    s = _src(spark, source_dir)
    return quality.check_review_after_purchase(s.current("order_reviews"), s.current("order_headers"))


def check_scd2_tiling(spark, source_dir) -> DataFrame:
    return quality.check_scd2_tiling(_wh(spark, source_dir).dim_customer)


def check_score_iff_answered(spark, source_dir) -> DataFrame:
    return quality.check_score_iff_answered(_wh(spark, source_dir).fct_reviews)


def quality_gate(spark, source_dir) -> DataFrame:
    """The whole suite over models persisted once for all checks."""
    wh = _wh(spark, source_dir, persist=True)
    return quality.quality_gate(_check_models(wh), warehouse_build.checked_tables(wh))



# ---- temporal views ---------------------------------------------------------------------

def milestone_reach(spark, source_dir) -> DataFrame:
    return temporal.milestone_reach(_src(spark, source_dir).current("order_headers"))


def order_state_as_of(spark, source_dir, t: datetime = datetime(2017, 11, 24, 12, 0, 0)) -> DataFrame:
    return temporal.order_state_as_of(_src(spark, source_dir).log("order_headers"), t)


def review_visibility(spark, source_dir) -> DataFrame:
    s = _src(spark, source_dir)
    return temporal.review_visibility(s.current("order_reviews"), s.current("order_headers"))


def review_state_as_of(spark, source_dir, t: datetime = datetime(2018, 1, 15)) -> DataFrame:
    s = _src(spark, source_dir)
    return temporal.review_state_as_of(s.current("order_reviews"), s.current("order_headers"), t)


def first_seen(spark, source_dir) -> DataFrame:
    s = _src(spark, source_dir)
    return temporal.first_seen(s.current("order_items"), s.current("order_headers"))


def timeline_bounds(spark, source_dir) -> DataFrame:
    s = _src(spark, source_dir)
    return temporal.timeline_bounds(s.current("order_headers"), s.current("order_reviews"))


def changes_between(
    spark, source_dir, a: datetime = datetime(2018, 3, 1), b: datetime = datetime(2018, 3, 8)
) -> DataFrame:
    return temporal.changes_between(_src(spark, source_dir).change_logs, a, b)


def change_replay_equivalence(spark, source_dir, seed: int = 42) -> DataFrame:
    checkpoint_root(spark)
    cuts = temporal.random_cuts(40, datetime(2016, 10, 1), datetime(2018, 11, 10), seed)
    return temporal.change_replay_equivalence(_src(spark, source_dir).change_logs, cuts)


# ---- loading ----------------------------------------------------------------------------

RAW_COLUMNS = ["_src_created_at", "_src_updated_at", "_loaded_at"]


def _loaded_store(spark, source_dir, purpose: str) -> tuple[RawStore, SourceSet]:
    s = _src(spark, source_dir)
    store = RawStore(spark, work_dir(spark, purpose))
    store.load(s.change_logs, DAILY_RUNS, LOOKBACK)
    return store, s


def incremental_raw_load(spark, source_dir) -> DataFrame:
    """All daily runs as one retry-safe batch; returns the raw order headers."""
    store, _ = _loaded_store(spark, source_dir, "raw-load")
    return store.raw("order_headers").select(*ORDER_HEADERS.column_names, *RAW_COLUMNS)


def load_run_audit(spark, source_dir) -> DataFrame:
    store, _ = _loaded_store(spark, source_dir, "raw-audit")
    return load.audit_rows(store.run_log())


def retry_safe_load(spark, source_dir, fail_at: datetime = datetime(2017, 6, 1)) -> DataFrame:
    """Daily loads where the run at ``fail_at`` fails after writing ``order_items`` and is
    retried; raises if the failure became visible to readers."""
    s = _src(spark, source_dir)
    store = RawStore(spark, work_dir(spark, "raw-retry"))
    logs = s.change_logs
    store.load(logs, RunSchedule.daily(DAILY_RUNS.first, fail_at - timedelta(days=1)), LOOKBACK)
    before = (store.committed_batches(), store.watermark(), store.raw("order_items").count())
    try:
        store.load(logs, RunSchedule.single(fail_at), LOOKBACK, fail_after="order_items")
    except load.LoadFailed:
        pass
    after = (store.committed_batches(), store.watermark(), store.raw("order_items").count())
    if sorted(before[0]) != sorted(after[0]) or before[1:] != after[1:]:
        raise load.LoadFailed("a failed load attempt became visible")
    store.load(logs, RunSchedule.single(fail_at), LOOKBACK)
    store.load(logs, RunSchedule.daily(fail_at + timedelta(days=1), DAILY_RUNS.last), LOOKBACK)
    return store.raw("order_items").select(*ORDER_ITEMS.column_names, *RAW_COLUMNS)


def rerun_idempotence(spark, source_dir, cutoff: datetime = datetime(2018, 11, 11)) -> DataFrame:
    """After the daily loads, one run with a ten-year lookback: keys extracted and applied."""
    store, _ = _loaded_store(spark, source_dir, "raw-rerun")
    s = _src(spark, source_dir)
    store.load(s.change_logs, RunSchedule.single(cutoff), timedelta(days=3653))
    last = store.run_log().orderBy(F.col("watermark_to").desc()).limit(1)
    return last.select(F.explode("extracted").alias("table_name", "extracted"), "applied").select(
        "table_name", "extracted", F.col("applied")[F.col("table_name")].alias("applied")
    )


def late_commit_recovery(spark, source_dir) -> DataFrame:
    s = _src(spark, source_dir)
    parts = [load.late_commit_versions(s.log(n), CHANGE_LOGS[n], DAILY_RUNS, LOOKBACK) for n in CHANGE_LOGS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _replayed_raw(s: SourceSet, materialize: bool = False) -> dict[str, DataFrame]:
    """Raw tables after the daily runs, replayed without writing; checkpointed when several
    comparisons read them."""
    raws = load.replay_raw(s.change_logs, DAILY_RUNS, LOOKBACK)
    if materialize:
        checkpoint_root(s.spark)
        raws = {n: df.checkpoint() for n, df in raws.items()}
    return raws


def source_freshness(spark, source_dir, now: datetime = datetime(2018, 11, 12, 6, 0, 0)) -> DataFrame:
    return quality.source_freshness(_replayed_raw(_src(spark, source_dir)), now)


def raw_row_counts(spark, source_dir) -> DataFrame:
    s = _src(spark, source_dir)
    parts = [s.current(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = out.agg(F.sum("row_count").cast("long").alias("row_count")).select(F.lit("total").alias("table_name"), "row_count")
    return out.unionByName(total)


def source_conform(spark, source_dir) -> DataFrame:
    return conform.conform_location(_src(spark, source_dir).current("sellers")).select(
        "seller_id", "zip_code_prefix", "city", "state"
    )


# ---- reconciliation ---------------------------------------------------------------------

def _stored_differences(spark, source_dir, purpose: str) -> DataFrame:
    store, s = _loaded_store(spark, source_dir, purpose)
    return raw_audit.all_differences(store, s.change_logs, LAST_CUTOFF)


def reconcile_missing(spark, source_dir) -> DataFrame:
    return reconcile.reconcile_missing(_stored_differences(spark, source_dir, "raw-missing"))


def reconcile_stale(spark, source_dir) -> DataFrame:
    return reconcile.reconcile_stale(_stored_differences(spark, source_dir, "raw-stale"))


def reconcile_phantom(spark, source_dir) -> DataFrame:
    return reconcile.reconcile_phantom(_stored_differences(spark, source_dir, "raw-phantom"))


def reconcile_source_totals(spark, source_dir) -> DataFrame:
    store, s = _loaded_store(spark, source_dir, "raw-totals")
    return raw_audit.source_totals(store, s.change_logs, LAST_CUTOFF)


def _mart_totals(s: SourceSet, raws: dict[str, DataFrame]) -> DataFrame:
    current = {**raws, "category_translation": s.log("category_translation")}
    wh = Warehouse(s.spark, current, customers_log=s.log("customers"))
    facts_read = {"fct_orders": wh.orders("items", "payments"), "fct_order_items": wh.fct_order_items, "fct_reviews": wh.fct_reviews}
    return reconcile.reconcile_mart_totals(raws, facts_read)


def reconcile_mart_totals(spark, source_dir) -> DataFrame:
    s = _src(spark, source_dir)
    return _mart_totals(s, _replayed_raw(s, materialize=True))


def reconcile_report(spark, source_dir) -> DataFrame:
    """Audit of freshly loaded raw tables and of the facts built from them, appended to a history of reports."""
    store, s = _loaded_store(spark, source_dir, "raw-report")
    totals = _mart_totals(s, {name: store.raw(name) for name in CHANGE_LOGS})
    return raw_audit.audit(store, s.change_logs, LAST_CUTOFF, f"{store.root}/_reconcile_runs", totals)


def raw_compaction_equivalence(spark, source_dir, compact_after: datetime = datetime(2018, 1, 1)) -> DataFrame:
    """Daily loads with one compaction on the way: the raw tables read from its snapshot and
    the later batches against those read from every batch."""
    s = _src(spark, source_dir)
    store = RawStore(spark, work_dir(spark, "raw-compacted"))
    first = store.load(s.change_logs, RunSchedule.daily(DAILY_RUNS.first, compact_after), LOOKBACK)
    snapshot = store.rewrite()
    later = store.load(s.change_logs, RunSchedule.daily(compact_after + timedelta(days=1), DAILY_RUNS.last), LOOKBACK)
    applied = store.run_log().filter(F.col("batch") == later.batch_id).select(F.explode("applied").alias("table_name", "n"))
    applied = applied.groupBy("table_name").agg(F.sum("n").cast("long").alias("later_applied"))
    out = None
    for name in CHANGE_LOGS:
        now, every = store.raw(name), store.raw(name, [first.batch_id, later.batch_id])
        row = side_by_side(
            store.raw(name, [snapshot]).agg(F.count(F.lit(1)).alias("snapshot_rows")), now.agg(F.count(F.lit(1)).alias("raw_rows")),
            fingerprint.differing_rows(now, every).agg(F.count(F.lit(1)).alias("mismatches")),
        ).withColumn("table_name", F.lit(name))
        out = row if out is None else out.unionByName(row)
    return out.join(applied, "table_name", "left").select(
        "table_name", "snapshot_rows", F.coalesce("later_applied", F.lit(0)).alias("later_applied"), "raw_rows", "mismatches"
    )


def revenue_restatement(spark, source_dir) -> DataFrame:
    s = _src(spark, source_dir)
    return restatement.revenue_restatement(s.log("order_headers"), s.log("order_items"))


def mart_change_feed(spark, source_dir) -> DataFrame:
    """Rows of the seller mart that each daily load inserted, updated or deleted, as a stored table."""
    out = work_dir(spark, "mart-feed")
    mart_feed.seller_mart_feed(_src(spark, source_dir).change_logs, DAILY_RUNS).write.parquet(out)
    return spark.read.parquet(out)


def change_log_rebuild(spark, source_dir) -> DataFrame:
    """Write change logs rebuilt from final rows, laid out as a source folder; returns that of the orders."""
    s, out = _src(spark, source_dir), work_dir(spark, "rebuilt-logs")
    logs = change_log.rebuild({name: s.current(name) for name in CHANGE_LOGS}, s.log("customers"))
    for name, rows in {**logs, "category_translation": s.log("category_translation")}.items():
        rows.write.parquet(table_path(out, name))
    orders = SourceSet(spark, out).log("order_headers").withColumnRenamed("updated_at", "changed_at")
    return orders.select("order_id", "changed_at", *ORDER_HEADERS.column_names[1:])


# ---- build, export, compare -------------------------------------------------------------

def star_schema_build(spark, source_dir) -> DataFrame:
    """Full refresh: write the ten models (facts partitioned by month), run the quality
    gate over the written tables, and mark the build usable only if it passes."""
    s = _src(spark, source_dir)
    wh = Warehouse.from_sources(s, persist=("stg_orders", "stg_order_items", "stg_payments", "stg_reviews"))
    build = warehouse_build.write_models(wh, work_dir(spark, "star"))
    gate = warehouse_build.gate_written(build, wh, warehouse_build.checked_tables(wh))
    warehouse_build.mark_usable(build, gate)
    counts = warehouse_build.row_counts(build)
    wh.release()
    return counts


def resumable_refresh(spark, source_dir, cutoffs=(datetime(2018, 6, 1), datetime(2018, 11, 10))) -> DataFrame:
    """Two scheduled refreshes. The second stops between two facts and a new job goes on with it;
    raises if readers saw the unfinished models."""
    s, root = _src(spark, source_dir), work_dir(spark, "refresh")
    job = Refresh(spark, root, s)
    job.run(cutoffs[0])
    seen = job.models()
    try:
        job.run(cutoffs[1], fail_after="fct_orders")
    except warehouse_build.BuildStopped:
        pass
    job = Refresh(spark, root, s)
    if job.models() != seen:
        raise warehouse_build.BuildStopped("an unfinished build became visible")
    job.run(cutoffs[1])
    return job.report()


def table_fingerprint(spark, source_dir) -> DataFrame:
    return fingerprint.fingerprints(_contract_models(_wh(spark, source_dir, persist=True)))


def _contract_models(wh: Warehouse) -> dict[str, DataFrame]:
    return {n: df.drop("_loaded_at") for n, df in wh.models().items()}


def export_marts_csv(spark, source_dir) -> DataFrame:
    return csv_io.export_csv(_contract_models(_wh(spark, source_dir, persist=True)), work_dir(spark, "csv-export"))


def import_marts_csv(spark, source_dir) -> DataFrame:
    models = _contract_models(_wh(spark, source_dir, persist=True))
    out = work_dir(spark, "csv-roundtrip")
    csv_io.export_csv(models, out)
    return csv_io.round_trip_report(models, out)


def closed_sample(spark, source_dir, n: int = 1500, seed: int = 7) -> DataFrame:
    s = _src(spark, source_dir)
    logs = {**s.change_logs, "category_translation": s.log("category_translation")}
    out = work_dir(spark, "sample")
    sample.write_sample(sample.closed_sample(logs, n, seed), out)
    return sample.sample_counts(spark, out)


def schema_change_guard(spark, source_dir) -> DataFrame:
    """Compare a freshly computed order fact with the stored one; rows mean the build
    must stop before writing."""
    wh = _wh(spark, source_dir)
    target_dir = work_dir(spark, "schema-guard")
    wh.fct_orders.write.parquet(target_dir)
    stored = spark.read.parquet(target_dir)
    return incremental.schema_differences(stored, _wh(spark, source_dir).fct_orders)


def _incremental_build(spark, s: SourceSet, batches: list[RunSchedule]):
    """Daily loads; after each batch of them, merge recomputed fact rows.

    One pass over the change logs finds what every daily run applies. Each merge then sees the
    raw tables as they stood after its last run, and the rows applied since the merge before.
    """
    store = RawStore(spark, work_dir(spark, "incr-raw"))
    facts_store = incremental.FactStore(spark, work_dir(spark, "incr-facts"))
    logs = s.change_logs
    old_history, merged = None, 0
    loaded = store.load(logs, RunSchedule(batches[0].first, batches[0].step, sum(b.count for b in batches)), LOOKBACK)
    applied = {n: store.delta(n, loaded.batch_id) for n in CHANGE_LOGS}
    for sched in batches:
        last = merged + sched.count
        raws = {n: load.raw_state(rows.filter(F.col("run_no") <= last), CHANGE_LOGS[n]).drop("run_no") for n, rows in applied.items()}
        delta = {n: rows.filter((F.col("run_no") > merged) & (F.col("run_no") <= last)) for n, rows in applied.items()}
        new_history = history.replay_snapshots(logs["customers"], RunSchedule.daily(DAILY_RUNS.first, sched.last))
        new_history = new_history.checkpoint()
        people = incremental.changed_people(old_history, new_history)
        facts_store.apply(incremental.recompute(raws, delta, new_history, people, facts_store.current("fct_orders")))
        old_history, merged = new_history, last
    return store, facts_store, old_history


def incremental_fact_merge(spark, source_dir) -> DataFrame:
    s = _src(spark, source_dir)
    _, facts_store, _ = _incremental_build(spark, s, DAILY_RUNS.split_by_months(3))
    return facts_store.current("fct_orders").select(
        "order_id", "customer_sk", "gross_revenue", "payment_value", "order_status", "customer_order_number", "is_late"
    )


def rebuild_equivalence(spark, source_dir) -> DataFrame:
    """Incremental build against a full refresh over the same raw tables and history, and
    the full refresh run again."""
    s = _src(spark, source_dir)
    store, facts_store, hist = _incremental_build(spark, s, DAILY_RUNS.split_by_months(3))
    current = {**store.raws(), "category_translation": s.log("category_translation")}
    # Each build keeps its models, since its marts, fingerprints and comparisons all read them.
    full, rerun, inc = (Warehouse(spark, current, history_table=hist, persist=True) for _ in range(3))
    for name in incremental.FACT_KEYS:
        inc.use(name, facts_store.current(name).checkpoint())
    builds = {k: _contract_models(wh) for k, wh in (("inc", inc), ("full", full), ("rerun", rerun))}
    fp = {k: fingerprint.fingerprints(models).collect() for k, models in builds.items()}
    by = {k: {r["model_name"]: (r["row_count"], r["fingerprint"]) for r in v} for k, v in fp.items()}

    def compare(name: str) -> tuple:
        diff = fingerprint.differing_rows(builds["inc"][name], builds["full"][name]).count()
        return name, by["inc"][name] == by["full"][name], by["rerun"][name] == by["full"][name], diff

    rows = run_together(spark, compare, builds["inc"])
    return spark.createDataFrame(
        rows, "model_name string, incremental_equals_full boolean, rerun_equals_full boolean, differing_rows bigint"
    )


# ---- streaming --------------------------------------------------------------------------

def _stream_paths(source_dir: str) -> dict[str, str]:
    """File-stream paths of the change logs (a glob matching each table's file or folder)."""
    return {n: f"{source_dir.rstrip('/')}/{n}.parquet*" for n in CHANGE_LOGS}


def stream_upsert(spark, source_dir) -> DataFrame:
    """Stream every change log into raw tables until the input is drained; returns the
    surveys table as the upserts left it."""
    root = work_dir(spark, "stream-upsert")
    for q in upsert.start_upserts(spark, _stream_paths(source_dir), f"{root}/raw", f"{root}/_checkpoints"):
        q.awaitTermination()
    table = upsert.VersionedTable(spark, f"{root}/raw/order_reviews", CHANGE_LOGS["order_reviews"])
    return table.current().select(*CHANGE_LOGS["order_reviews"].column_names, "created_at", "updated_at")


def stream_refresh(spark, source_dir) -> DataFrame:
    """Run the per-micro-batch refresh over the change-log streams; one result row per batch."""
    root = work_dir(spark, "stream-refresh")
    job = refresh.RefreshJob(spark, root, _src(spark, source_dir).log("category_translation"))
    refresh.start_refresh(spark, _stream_paths(source_dir), job, f"{root}/_checkpoint").awaitTermination()
    return job.results()


# ---- fulfilment -------------------------------------------------------------------------

def order_status_funnel(spark, source_dir) -> DataFrame:
    return fulfilment.order_status_funnel(_src(spark, source_dir).current("order_headers"))


def seller_delivery_sla(spark, source_dir) -> DataFrame:
    s = _src(spark, source_dir)
    return fulfilment.seller_delivery_sla(s.current("order_items"), s.current("order_headers"))


def daily_order_backlog(spark, source_dir) -> DataFrame:
    s = _src(spark, source_dir)
    return track_record.daily_order_backlog(s.log("order_headers"), s.current("order_headers"), s.current("order_reviews"))


def seller_record_at_purchase(spark, source_dir) -> DataFrame:
    s = _src(spark, source_dir)
    return track_record.seller_record_at_purchase(s.current("order_headers"), s.current("order_items"), s.current("order_reviews"))
