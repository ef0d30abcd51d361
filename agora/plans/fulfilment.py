"""How far and how fast orders move through their lifecycle, and how punctually sellers ship."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.plans.facts import CURRENT_ROWS_SQL
from agora.plans.temporal import milestone_reach


def _median_hours(start: str, end: str) -> Column:
    """Times are whole seconds, so an exact median counts few distinct values."""
    return F.median(F.timestamp_diff("SECOND", F.col(start), F.col(end)) / 3600)


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Per purchase month: orders that reached each stage, and median hours from stage to stage."""
    reached = milestone_reach(orders).where(F.col("reach_purchase").isNotNull())
    return reached.groupBy(F.trunc("reach_purchase", "month").alias("month")).agg(
        F.count("reach_purchase").alias("placed"),
        F.count("reach_approved").alias("approved"),
        F.count("reach_carrier").alias("shipped"),
        F.count("reach_delivered").alias("delivered"),
        _median_hours("reach_purchase", "reach_approved").alias("hours_to_approve"),
        _median_hours("reach_approved", "reach_carrier").alias("hours_to_ship"),
        _median_hours("reach_carrier", "reach_delivered").alias("hours_to_deliver"),
    )


def seller_delivery_sla(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: items of valid orders handed to the carrier, and those past their limit."""
    shipped = orders.where(~F.col("order_status").isin("canceled", "unavailable") & F.col("purchased_at").isNotNull())
    shipped = shipped.where(F.col("delivered_carrier_at").isNotNull()).select("order_id", "purchased_at", "delivered_carrier_at")
    limited = items.where(F.col("seller_id").isNotNull() & F.col("shipping_limit_at").isNotNull())
    late = F.when(F.col("delivered_carrier_at") > F.col("shipping_limit_at"), 1)
    counted = limited.select("order_id", "seller_id", "shipping_limit_at").join(shipped, "order_id")
    return counted.groupBy("seller_id", F.trunc("purchased_at", "month").alias("month")).agg(
        F.count("*").alias("handed_items"), F.count(late).alias("late_items"), (F.count(late) / F.count("*")).alias("late_share")
    )


# ---- reference SQL (DuckDB) --------------------------------------------------------------

SELLER_DELIVERY_SLA_SQL = "WITH " + CURRENT_ROWS_SQL + """
SELECT i.seller_id, date_trunc('month', o.purchased_at)::DATE AS month, count(*) AS handed_items,
       count(*) FILTER (WHERE o.delivered_carrier_at > i.shipping_limit_at) AS late_items,
       avg((o.delivered_carrier_at > i.shipping_limit_at)::INTEGER) AS late_share
FROM cur_orders o, cur_items i
WHERE o.order_id = i.order_id AND o.order_status NOT IN ('canceled', 'unavailable') AND o.purchased_at IS NOT NULL
  AND o.delivered_carrier_at IS NOT NULL AND i.shipping_limit_at IS NOT NULL AND i.seller_id IS NOT NULL
GROUP BY ALL"""
