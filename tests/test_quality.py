"""Each check finds a fault planted in otherwise clean models; the gate counts it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from agora.operators.versions import newest_per_key
from agora.plans import quality
from agora.plans.schedule import RunSchedule
from agora.plans.warehouse import Warehouse
from agora.schemas import CHANGE_LOGS
from tests import fixture


@pytest.fixture(scope="module")
def models(spark):
    tables = fixture.build(spark)
    current = {n: (newest_per_key(df, CHANGE_LOGS[n].key) if n in CHANGE_LOGS else df) for n, df in tables.items()}
    wh = Warehouse(spark, current, customers_log=tables["customers"],
                   schedule=RunSchedule.daily(dt.date(2016, 12, 1), dt.date(2017, 4, 1)))
    m = {**wh.models(), "stg_orders": wh.stg_orders, "stg_order_items": wh.stg_order_items,
         "stg_payments": wh.stg_payments, "stg_reviews": wh.stg_reviews, "stg_products": wh.stg_products,
         "stg_sellers": wh.stg_sellers}
    return m, current


def _failures(models, tables):
    return {r.check_name: (r.failures, r.status) for r in quality.quality_gate(models, tables).collect()}


def test_clean_fixture_passes_the_gate(models):
    m, tables = models
    got = _failures(m, tables)
    assert got["gate"] == (0, "pass")
    assert all(status == "pass" for status in (s for _, s in got.values()))


def test_planted_faults_are_found(models):
    m, tables = models
    bad = dict(m)
    bad["fct_orders"] = m["fct_orders"].withColumn(
        "approved_at", F.when(F.col("order_id") == "o1", F.lit(dt.datetime(2016, 12, 31))).otherwise(F.col("approved_at"))
    ).withColumn("gross_revenue", F.when(F.col("order_id") == "o3", F.lit(Decimal("-1.00"))).otherwise(F.col("gross_revenue")).cast("decimal(22,2)"))
    bad["stg_payments"] = m["stg_payments"].withColumn("payment_type", F.lit("Credit_Card"))
    bad["fct_order_items"] = m["fct_order_items"].unionByName(m["fct_order_items"].limit(1))
    bad["fct_reviews"] = m["fct_reviews"].withColumn("score", F.lit(None).cast("smallint"))
    bad["dim_customer"] = m["dim_customer"].withColumn("is_current", F.lit(True)).withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    bad_tables = dict(tables)
    bad_tables["order_items"] = tables["order_items"].withColumn("product_id", F.lit("nope"))
    got = _failures(bad, bad_tables)
    for name in (
        "check_lifecycle_order", "fct_orders.gross_revenue.non_negative", "stg_payments.payment_type.accepted_values",
        "fct_order_items.order_id+order_item_id.unique_combination", "check_score_iff_answered",
        "check_one_current_version", "check_scd2_tiling", "order_items.product_id.relationships", "check_revenue_equals_items",
    ):
        assert got[name][0] > 0 and got[name][1] == "error", name
    assert got["gate"][1] == "error"
    rel = quality.check_relationships(bad_tables).collect()
    assert [(r.relationship, r.missing_value, r.child_rows) for r in rel] == [("order_items.product_id", "nope", 3)]


def test_warn_checks_do_not_fail_the_gate(models):
    m, tables = models
    bad = dict(m)
    bad["fct_orders"] = m["fct_orders"].withColumn("delivered_customer_at", F.lit(None).cast("timestamp_ntz"))
    got = _failures(bad, tables)
    assert got["check_delivered_has_date"] == (2, "warn")
    assert got["gate"] == (0, "pass")
