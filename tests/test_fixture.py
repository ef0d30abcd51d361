"""Facts, marts and business-time views on the three-order fixture, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from agora.operators.versions import newest_per_key
from agora.plans import dashboards, temporal
from agora.plans.schedule import RunSchedule
from agora.plans.warehouse import Warehouse
from agora.schemas import CHANGE_LOGS
from tests import fixture

T = dt.datetime


@pytest.fixture(scope="module")
def tables(spark):
    return fixture.build(spark)


@pytest.fixture(scope="module")
def wh(spark, tables):
    current = {n: (newest_per_key(df, CHANGE_LOGS[n].key) if n in CHANGE_LOGS else df) for n, df in tables.items()}
    return Warehouse(spark, current, customers_log=tables["customers"],
                     schedule=RunSchedule.daily(dt.date(2016, 12, 1), dt.date(2017, 4, 1)))


def test_order_fact(wh):
    rows = {r.order_id: r for r in wh.fct_orders.collect()}
    assert [rows[o].gross_revenue for o in ("o1", "o2", "o3")] == [Decimal("33.00"), Decimal("0.00"), Decimal("33.00")]
    assert rows["o1"].delivery_days == Decimal("7.21") and rows["o1"].delay_days == -2 and not rows["o1"].is_late
    assert rows["o3"].delivery_days == Decimal("4.25") and rows["o3"].delay_days == 1 and rows["o3"].is_late
    assert rows["o3"].customer_order_number == 2 and rows["o3"].cohort_month == dt.date(2017, 1, 1)
    assert rows["o2"].payment_value == Decimal("5.00") and rows["o3"].payment_value == Decimal("0.00")
    assert rows["o1"].customer_sk != rows["o3"].customer_sk
    assert rows["o1"].seller_count == 1 and rows["o1"].item_count == 2


def test_dimensions_and_marts(wh):
    products = {r.product_id: r for r in wh.dim_product.collect()}
    assert products["p1"].category == "bed_table" and products["p2"].category == "brinquedos"
    assert products["p3"].category == "unknown" and products["p2"].volume_cm3 is None
    sellers = {r.seller_id: r for r in wh.dim_seller.collect()}
    assert sellers["s1"].city == "Mogi-Guacu" and sellers["s1"].state == "SP"
    mart = {(r.seller_id, r.month): r for r in wh.mart_seller_monthly.collect()}
    s1 = mart[("s1", dt.date(2017, 1, 1))]
    assert (s1.orders, s1.items, s1.revenue, s1.delivered_orders, s1.avg_review_score) == (1, 2, Decimal("33.00"), 1, Decimal("4.00"))
    s2 = mart[("s2", dt.date(2017, 3, 1))]
    assert s2.late_orders == 1 and s2.avg_review_score is None
    cohorts = {(r.cohort_month, r.months_since_first): r for r in wh.mart_customer_cohorts.collect()}
    assert cohorts[(dt.date(2017, 1, 1), 2)].active_customers == 1
    assert cohorts[(dt.date(2017, 1, 1), 0)].cohort_size == 1
    assert dashboards.total_revenue(wh.fct_orders).first().revenue == Decimal("66.00")


def test_review_is_hidden_until_answered(tables):
    orders = newest_per_key(tables["order_headers"], ["order_id"])
    reviews = tables["order_reviews"]
    at_10 = temporal.review_state_as_of(reviews, orders, T(2017, 1, 10)).first()
    at_12 = temporal.review_state_as_of(reviews, orders, T(2017, 1, 12)).first()
    assert at_10.score is None and at_12.score == 4
    assert temporal.review_state_as_of(reviews, orders, T(2017, 1, 8)).count() == 0


def test_milestones_and_first_sales(tables):
    orders = newest_per_key(tables["order_headers"], ["order_id"])
    m = {r.order_id: r for r in temporal.milestone_reach(orders).collect()}
    assert m["o3"].reach_carrier == T(2017, 3, 1, 10) and m["o2"].reach_delivered is None
    assert m["o1"].last_event_at == T(2017, 1, 8, 15)
    seen = {(r.entity, r.entity_id): r.first_sold_at for r in temporal.first_seen(tables["order_items"], orders).collect()}
    assert seen[("seller", "s2")] == T(2017, 3, 1, 9) and ("product", "p3") not in seen
