"""How monthly revenue changed after a month was closed.

Every stored version of an order or item holds from its commit until a newer version is
committed. So one pass over the versions tells which of them a month's close saw, however
many months there are; no table is rebuilt as of each close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from agora.functions import is_valid_order, month_start

MONEY = DecimalType(22, 2)


def version_lifetimes(log: DataFrame, key, columns) -> DataFrame:
    """One row per version with ``seen_from`` and ``seen_until``, when commits made it the newest one and ended that.

    A version that came after a newer one was committed is never the newest: its times cross.
    ``seen_until`` is NULL for the current version.
    """
    versions = log.groupBy(*key, "updated_at").agg(
        F.min("committed_at").alias("seen_from"), *[F.min_by(c, F.struct("committed_at", c)).alias(c) for c in columns if c not in key]
    )
    newer = Window.partitionBy(*key).orderBy(F.desc("updated_at")).rowsBetween(Window.unboundedPreceding, -1)
    return versions.withColumn("seen_until", F.min("seen_from").over(newer))


def _seen_at(instant) -> F.Column:
    return (F.col("seen_from") <= instant) & (F.col("seen_until").isNull() | (F.col("seen_until") > instant))


def revenue_restatement(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per purchase month, revenue at its close and now, and what the difference is made of.

    Both inputs are change logs. A month closes when the next one begins. Valid orders count
    in the month of their purchase time, with the items of the same state. ``late_revenue``
    comes from orders that count there only now, ``dropped_revenue`` from those that did only
    at the close, ``corrected_revenue`` is the change of orders that count in both.
    """
    orders = version_lifetimes(order_headers, ["order_id"], ["order_status", "purchased_at"])
    orders = orders.filter(is_valid_order() & F.col("purchased_at").isNotNull()).withColumn("month", month_start("purchased_at").cast("date"))
    close = F.add_months("month", 1).cast("timestamp_ntz")
    states = orders.select(
        "order_id", "month", close.alias("close"), _seen_at(close).alias("closed"), F.col("seen_until").isNull().alias("current")
    ).filter("closed or current")
    # An order is in a month at most twice: as one version or as two.
    states = states.groupBy("order_id", "month", "close").agg(F.max("closed").alias("closed"), F.max("current").alias("current"))

    items = version_lifetimes(order_items, ["order_id", "order_item_id"], ["price", "freight_value"])
    value = F.col("price") + F.col("freight_value")
    revenue = lambda seen: F.coalesce(F.sum(F.when(seen, value)), F.lit(0)).cast(MONEY)
    per_order = states.join(items, "order_id", "left").groupBy("order_id", "month", "closed", "current").agg(
        revenue(_seen_at(F.col("close"))).alias("then"), revenue(F.col("seen_until").isNull()).alias("now")
    )
    total = lambda counts, amount: F.coalesce(F.sum(F.when(counts, amount)), F.lit(0)).cast(MONEY)
    closed, current, then, now = (F.col(c) for c in ("closed", "current", "then", "now"))
    return per_order.groupBy("month").agg(
        total(closed, then).alias("closed_revenue"), total(current, now).alias("current_revenue"),
        total(current & ~closed, now).alias("late_revenue"), total(closed & ~current, then).alias("dropped_revenue"),
        total(closed & current, now - then).alias("corrected_revenue"),
    )


#: The same figures from one state of both tables per month.
REVENUE_RESTATEMENT_SQL = """
WITH months AS (SELECT DISTINCT date_trunc('month', purchased_at)::DATE AS month FROM order_headers WHERE purchased_at IS NOT NULL),
closes AS (SELECT month, (month + INTERVAL 1 MONTH)::TIMESTAMP AS close FROM months),
then_orders AS (SELECT month, order_id, order_status, purchased_at FROM closes JOIN order_headers ON committed_at <= close
                QUALIFY row_number() OVER (PARTITION BY month, order_id ORDER BY updated_at DESC) = 1),
then_items AS (SELECT month, order_id, price + freight_value AS value FROM closes JOIN order_items ON committed_at <= close
               QUALIFY row_number() OVER (PARTITION BY month, order_id, order_item_id ORDER BY updated_at DESC) = 1),
now_orders AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
now_items AS (SELECT *, price + freight_value AS value FROM order_items
              QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC) = 1),
closed AS (SELECT o.month, o.order_id, coalesce(sum(i.value), 0) AS value FROM then_orders o LEFT JOIN then_items i USING (month, order_id)
           WHERE order_status NOT IN ('canceled', 'unavailable') AND date_trunc('month', purchased_at) = month GROUP BY ALL),
current AS (SELECT date_trunc('month', purchased_at)::DATE AS month, o.order_id, coalesce(sum(i.value), 0) AS value
            FROM now_orders o LEFT JOIN now_items i USING (order_id)
            WHERE order_status NOT IN ('canceled', 'unavailable') AND purchased_at IS NOT NULL GROUP BY ALL)
SELECT month, coalesce(sum(c.value), 0) AS closed_revenue, coalesce(sum(n.value), 0) AS current_revenue,
       coalesce(sum(n.value) FILTER (c.value IS NULL), 0) AS late_revenue, coalesce(sum(c.value) FILTER (n.value IS NULL), 0) AS dropped_revenue,
       coalesce(sum(n.value - c.value), 0) AS corrected_revenue
FROM closed c FULL JOIN current n USING (month, order_id) GROUP BY month"""
