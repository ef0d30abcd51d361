"""Seller reports on small hand-worked marts, and ranks of many sellers against a plain window."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from agora.plans import sellers, temporal

MART = (
    "seller_id string, seller_state string, seller_city string, month date, orders long, items long, revenue decimal(22,2), "
    "delivered_orders long, late_orders long, avg_review_score decimal(10,2)"
)


def small_mart(spark):
    jan, feb = dt.date(2018, 1, 1), dt.date(2018, 2, 1)
    rows = [
        ("a", "SP", "X", jan, 2, 3, Decimal("10.00"), 2, 1, Decimal("4.00")),
        ("a", "SP", "X", feb, 1, 1, Decimal("5.50"), 1, 0, Decimal("2.00")),
        ("b", "SP", "Y", jan, 1, 1, Decimal("15.50"), 0, 0, None),
        ("c", "RJ", "Z", feb, 4, 4, Decimal("1.00"), 4, 4, Decimal("1.00")),
    ]
    return spark.createDataFrame(rows, MART)


def test_seller_totals(spark):
    rows = {r.seller_id: r for r in sellers.seller_totals(small_mart(spark)).collect()}
    a = rows["a"]
    assert (a.orders, a.items, a.revenue, a.avg_review_score) == (3, 4, Decimal("15.50"), 3.0)
    assert abs(a.late_rate - 1 / 3) < 1e-12 and rows["b"].late_rate is None


def test_late_orders_by_state(spark):
    rows = {r.seller_state: r for r in sellers.late_by_seller_state(small_mart(spark)).collect()}
    assert (rows["SP"].late_orders, rows["SP"].delivered_orders) == (1, 3)
    assert rows["RJ"].late_rate == 1.0


def test_leaderboard_gives_ties_the_same_rank(spark):
    ranks = {r.seller_id: r.revenue_rank for r in sellers.seller_leaderboard(small_mart(spark)).collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3}


def test_scorecard_ranks_overall_and_in_the_state(spark):
    mart = small_mart(spark)
    known = spark.createDataFrame([("a",), ("b",), ("c",)], "seller_id string")
    rows = {r.lookup_id: r for r in sellers.seller_scorecard(sellers.seller_totals(mart), known, ("nobody",)).collect()}
    assert [(rows[i].rank_overall, rows[i].rank_in_state) for i in "abc"] == [(1, 1), (1, 1), (3, 1)]
    assert (rows["nobody"].state, rows["nobody"].rank_overall) == ("not found", 4)


def test_things_sold_only_in_undated_orders_are_kept(spark):
    items = spark.createDataFrame([("o", "p", "s")], "order_id string, product_id string, seller_id string")
    orders = spark.createDataFrame([("o", None)], "order_id string, purchased_at timestamp_ntz")
    assert [tuple(r) for r in temporal.first_seen(items, orders).orderBy("entity").collect()] == [("product", "p", None), ("seller", "s", None)]
