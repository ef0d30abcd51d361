"""A small hand-written marketplace: three orders, two people, one survey.

All rows are made up for the tests. Every source row has one version, committed a second
after it was written.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from agora.schemas import CHANGE_LOGS, CATEGORY_TRANSLATION

T = dt.datetime
SEC = dt.timedelta(seconds=1)


def _cv(t: dt.datetime):
    return (t, t, t + SEC)


def build(spark: SparkSession) -> dict[str, DataFrame]:
    o1 = ("o1", "c1", "u1", "delivered", T(2017, 1, 1, 10), T(2017, 1, 1, 12), T(2017, 1, 3, 8), T(2017, 1, 8, 15), dt.date(2017, 1, 10))
    o2 = ("o2", "c2", "u2", "canceled", T(2017, 1, 2, 10), T(2017, 1, 2, 11), None, None, dt.date(2017, 1, 20))
    o3 = ("o3", "c3", "u1", "delivered", T(2017, 3, 1, 9), T(2017, 3, 1, 10), T(2017, 3, 1, 9, 30), T(2017, 3, 5, 15), dt.date(2017, 3, 4))
    orders = [r + _cv(r[4]) for r in (o1, o2, o3)]
    items = [
        ("o1", 1, "p1", "s1", T(2017, 1, 7), Decimal("10.00"), Decimal("1.00")) + _cv(T(2017, 1, 1, 10)),
        ("o1", 2, "p2", "s1", T(2017, 1, 7), Decimal("20.00"), Decimal("2.00")) + _cv(T(2017, 1, 1, 10)),
        ("o3", 1, "p1", "s2", T(2017, 3, 7), Decimal("30.00"), Decimal("3.00")) + _cv(T(2017, 3, 1, 9)),
    ]
    payments = [
        ("o1", 1, "credit_card", 2, Decimal("33.00")) + _cv(T(2017, 1, 1, 12)),
        ("o2", 1, "boleto", 1, Decimal("5.00")) + _cv(T(2017, 1, 2, 11)),
    ]
    reviews = [("r1", "o1", 4, None, "  ótimo  ", T(2017, 1, 9), T(2017, 1, 11, 8)) + _cv(T(2017, 1, 11, 8))]
    customers = [
        ("u1", "01001", "sao paulo", "SP", T(2017, 1, 1, 10)) + _cv(T(2017, 1, 1, 10)),
        ("u2", "02002", "rio de janeiro", "RJ", T(2017, 1, 2, 10)) + _cv(T(2017, 1, 2, 10)),
        ("u1", "03003", "belo horizonte", "MG", T(2017, 3, 1, 9)) + _cv(T(2017, 3, 1, 9)),
    ]
    products = [
        ("p1", "cama_mesa", 10, 100, 1, 500, 10, 10, 10) + _cv(T(2016, 12, 1)),
        ("p2", "brinquedos", 10, 100, 2, 300, 5, 5, None) + _cv(T(2016, 12, 1)),
        ("p3", None, None, None, None, 0, 1, 1, 1) + _cv(T(2016, 12, 1)),
    ]
    sellers = [("s1", "4321", "mogi-guacu", "sp") + _cv(T(2016, 12, 1)), ("s2", "54321", "rio", "RJ") + _cv(T(2016, 12, 1))]
    data = {
        "order_headers": orders, "order_items": items, "order_payments": payments, "order_reviews": reviews,
        "customers": customers, "products": products, "sellers": sellers,
    }
    out = {name: spark.createDataFrame(rows, CHANGE_LOGS[name].source_schema) for name, rows in data.items()}
    out["category_translation"] = spark.createDataFrame(
        [("cama_mesa", "bed_table")], CATEGORY_TRANSLATION.source_schema
    )
    return out
