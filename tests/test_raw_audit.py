"""Stored raw tables are audited, repaired and compacted; revenue is restated. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from agora import jobs
from agora.plans import marts, raw_audit
from agora.plans.load import LOOKBACK, LoadFailed, RawStore
from agora.plans.restatement import REVENUE_RESTATEMENT_SQL, revenue_restatement
from agora.plans.schedule import RunSchedule
from agora.schemas import CHANGE_LOGS, ORDER_HEADERS, ORDER_ITEMS
from tests import fixture
from tests.conftest import assert_same_rows

T = dt.datetime
RUNS = RunSchedule.daily(T(2016, 12, 2), T(2017, 4, 1))


@pytest.fixture()
def loaded(spark, tmp_path):
    logs = {n: df for n, df in fixture.build(spark).items() if n in CHANGE_LOGS}
    store = RawStore(spark, str(tmp_path))
    store.load(logs, RUNS, LOOKBACK)
    return store, logs, str(tmp_path / "history")


def _lose_and_age(name, rows):
    if name == "order_items":
        return rows.filter("order_id <> 'o3'")
    if name == "sellers":
        return rows.withColumn("_src_updated_at", F.expr("CASE seller_id WHEN 's1' THEN _src_updated_at - INTERVAL 1 DAY ELSE _src_updated_at END"))
    return rows.unionByName(rows.withColumn("product_id", F.lit("ghost")).limit(1)) if name == "products" else rows


def test_audit_finds_damage_and_a_load_with_a_long_lookback_repairs_it(spark, loaded):
    store, logs, history = loaded
    raw_audit.require_ok(raw_audit.audit(store, logs, RUNS.last, history))
    store.rewrite(_lose_and_age)
    report = raw_audit.audit(store, logs, RUNS.last, history)
    failed = {r.check_name: r.source_value for r in report.filter("not ok").collect()}
    assert failed == {"order_items.missing": 1, "sellers.stale": 1, "products.phantom": 1, "item_revenue": Decimal("66.00"), "overall": None}
    with pytest.raises(raw_audit.AuditFailed, match="order_items.missing"):
        raw_audit.require_ok(report)
    store.load(logs, RunSchedule.single(T(2017, 4, 2)), dt.timedelta(days=3653))
    left = raw_audit.audit(store, logs, T(2017, 4, 2), history).filter("not ok").select("check_name").collect()
    assert {r.check_name for r in left} == {"products.phantom", "overall"}  # no load removes a row the source never had
    assert [r.ok for r in spark.read.parquet(history).orderBy("run_at").collect()] == [True, False, False]


def test_only_unequal_key_ranges_are_compared(loaded):
    store, logs, _ = loaded
    items, raw = logs["order_items"], store.raw("order_items")
    assert raw_audit.unequal_ranges(items, raw, ["order_id", "order_item_id"]).count() == 0
    assert raw_audit.unequal_ranges(items, raw.filter("order_id <> 'o3'"), ["order_id", "order_item_id"]).count() == 1


def test_compaction_changes_no_row_and_a_failed_one_is_not_seen(loaded):
    store, logs, _ = loaded
    before, batches = {n: store.raw(n).collect() for n in CHANGE_LOGS}, store.committed_batches()
    with pytest.raises(LoadFailed):
        store.rewrite(fail_after="order_items")
    assert store.committed_batches() == batches
    for _ in range(2):
        snapshot = store.rewrite()
        assert RawStore(store.spark, store.root).committed_batches() == [snapshot]
        assert all(sorted(store.raw(n).collect()) == sorted(before[n]) for n in ("order_headers", "order_items", "customers"))
    store.load(logs, RunSchedule.single(T(2017, 4, 2)), LOOKBACK)
    assert len(store.committed_batches()) == 2 and store.raw("sellers").count() == 2


def test_compaction_job(spark, tiny_dir):
    rows = jobs.raw_compaction_equivalence(spark, tiny_dir).collect()
    assert {r.table_name for r in rows} == set(CHANGE_LOGS)
    assert all(r.mismatches == 0 and r.snapshot_rows <= r.raw_rows <= r.snapshot_rows + r.later_applied for r in rows)


def test_restated_revenue_of_made_up_orders(spark):
    at = lambda month, day: T(2017, month, day)
    order = lambda key, status, purchased, seen: (key, "c", "u", status, purchased, None, None, None, None, purchased, seen, seen)
    item = lambda key, price, seen: (key, 1, "p", "s", None, Decimal(price), Decimal("0.00"), at(1, 1), seen, seen)
    orders = [
        order("kept", "delivered", at(1, 5), at(1, 6)), order("late", "delivered", at(1, 7), at(2, 3)),
        order("dropped", "shipped", at(1, 8), at(1, 9)), order("dropped", "canceled", at(1, 8), at(2, 9)),
        order("undated", "delivered", None, at(1, 9)), order("bare", "shipped", at(3, 1), at(3, 1)),
    ]
    items = [item("kept", "10.00", at(1, 6)), item("kept", "7.00", at(2, 2)), item("late", "5.00", at(2, 3)), item("dropped", "3.00", at(1, 9)), item("undated", "9.00", at(1, 9))]
    found = revenue_restatement(
        spark.createDataFrame(orders, ORDER_HEADERS.source_schema), spark.createDataFrame(items, ORDER_ITEMS.source_schema)
    ).orderBy("month").collect()
    assert [tuple(map(str, r)) for r in found] == [
        ("2017-01-01", "13.00", "12.00", "5.00", "3.00", "-3.00"), ("2017-03-01", "0.00", "0.00", "0.00", "0.00", "0.00")
    ]


def test_restated_revenue_matches_reference_sql(spark, small_dir, duck):
    assert_same_rows(jobs.revenue_restatement(spark, small_dir).collect(), duck.sql(REVENUE_RESTATEMENT_SQL).fetchall())


def test_mean_score_at_an_exact_half_rounds_up(spark):
    """Means of 3, 4 and 14/3 stars over eight orders are exactly 4.125."""
    scores = [(3,), (3,), (4,), (4,), (5, 5, 4), (5, 5, 4), (5, 5, 4), (5,)]
    orders = [(f"o{i}", "delivered", 20170101, True, False) for i in range(8)] + [("undated", "delivered", None, True, False)]
    reviews = [(f"o{i}", s) for i, own in enumerate(scores) for s in own]
    mart = marts.mart_seller_monthly(
        spark.createDataFrame(orders, "order_id string, order_status string, purchase_date_key int, is_delivered boolean, is_late boolean"),
        spark.createDataFrame([(o[0], "k", Decimal("1.00")) for o in orders], "order_id string, seller_sk string, item_revenue decimal(12,2)"),
        spark.createDataFrame(reviews, "order_id string, score int"),
        spark.createDataFrame([("k", "s", "SP", "x")], "seller_sk string, seller_id string, state string, city string"),
    ).collect()
    assert [(r.orders, r.avg_review_score) for r in mart] == [(8, Decimal("4.13"))]


def test_undated_orders_form_no_cohort(spark):
    orders = [("u", "delivered", 20170101), ("u", "delivered", None), ("v", "delivered", None)]
    cohorts = marts.mart_customer_cohorts(spark.createDataFrame(orders, "customer_unique_id string, order_status string, purchase_date_key int"))
    assert [tuple(r)[1:4] for r in cohorts.collect()] == [(0, 1, 1)]


def test_compact_tables_have_one_row_per_key_and_are_read_without_a_shuffle(loaded):
    store = loaded[0] if isinstance(loaded, tuple) else loaded
    rows = store.raw("sellers").count()
    assert not store.is_compact()
    store.rewrite(lambda name, rows: rows.unionByName(rows))  # an edit that repeats every key
    assert store.is_compact() and store.raw("sellers").count() == rows
    plan = store.raw("order_headers")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan
