"""Pre-aggregated marts: seller by month, and monthly acquisition cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from agora.functions import decimal_ratio, is_valid_order, month_offset
from agora.functions.columns import half_up_sql
from agora.plans.facts import ORDER_FACT_SQL, SUM, purchase_month

MART_SELLER_MONTHLY_COLUMNS = [
    "seller_id", "seller_state", "seller_city", "month", "orders", "items", "revenue", "delivered_orders",
    "late_orders", "avg_review_score",
]


def order_mean_scores(fct_reviews: DataFrame) -> DataFrame:
    """Per order, the exact mean score of its scored surveys (20 decimal places)."""
    scored = fct_reviews.filter(F.col("score").isNotNull())
    return scored.groupBy("order_id").agg(
        (F.sum(F.col("score").cast(DecimalType(20, 0))) / F.count(F.lit(1)).cast(DecimalType(20, 0)))
        .cast(DecimalType(20, 12))
        .alias("order_score")
    )


def mart_seller_monthly(
    fct_orders: DataFrame, fct_order_items: DataFrame, fct_reviews: DataFrame, dim_seller: DataFrame
) -> DataFrame:
    """Seller x purchase month over valid orders.

    Two-level aggregation: first per (seller, month, order), then per (seller, month), so
    distinct orders need no distinct aggregate and an order with two sellers counts for
    each. The score is the mean over orders of each order's mean survey score. Orders without
    a purchase date belong to no month.
    """
    orders = fct_orders.filter(is_valid_order() & F.col("purchase_date_key").isNotNull()).select(
        "order_id", purchase_month(fct_orders).alias("month"), "is_delivered", "is_late"
    )
    sellers = dim_seller.select(
        "seller_sk", "seller_id", F.col("state").alias("seller_state"), F.col("city").alias("seller_city")
    )
    items = fct_order_items.select("order_id", "seller_sk", "item_revenue").join(sellers, "seller_sk", "inner")
    per_order = (
        items.join(orders, "order_id", "inner")
        .groupBy("seller_id", "seller_state", "seller_city", "month", "order_id", "is_delivered", "is_late")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("item_revenue").alias("revenue"))
        .join(order_mean_scores(fct_reviews), "order_id", "left")
    )
    score_n = F.count("order_score").cast(DecimalType(20, 0))
    out = per_order.groupBy("seller_id", "seller_state", "seller_city", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").alias("items"),
        F.sum("revenue").cast(SUM).alias("revenue"),
        F.count(F.when(F.col("is_delivered"), 1)).alias("delivered_orders"),
        F.count(F.when(F.col("is_delivered") & F.col("is_late"), 1)).alias("late_orders"),
        # Means of orders are cut at 12 places: without a first rounding, an exact half could fall below itself.
        F.round(F.round(F.try_divide(F.sum("order_score"), score_n), 9), 2).cast(DecimalType(10, 2)).alias("avg_review_score"),
    )
    return out.select(*MART_SELLER_MONTHLY_COLUMNS)


def mart_customer_cohorts(fct_orders: DataFrame) -> DataFrame:
    """Cohort = month of a person's first valid order; active people per month offset.

    Offsets with nobody active have no row; orders without a purchase date count nowhere. Work per person happens on the distinct
    (person, month) table, at most one row per active month of a person.
    """
    active = (
        fct_orders.filter(is_valid_order() & F.col("customer_unique_id").isNotNull() & F.col("purchase_date_key").isNotNull())
        .select("customer_unique_id", purchase_month(fct_orders).alias("active_month"))
        .distinct()
    )
    active = active.withColumn(
        "cohort_month", F.min("active_month").over(Window.partitionBy("customer_unique_id"))
    ).withColumn("months_since_first", month_offset("cohort_month", "active_month"))
    cells = active.groupBy("cohort_month", "months_since_first").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = active.filter(F.col("months_since_first") == 0).groupBy("cohort_month").agg(
        F.countDistinct("customer_unique_id").alias("cohort_size")
    )
    out = cells.join(sizes, "cohort_month", "left")
    return out.select(
        "cohort_month", "months_since_first", "active_customers", "cohort_size",
        decimal_ratio("active_customers", "cohort_size", 4, num_scale=0).alias("retention_rate"),
    )


# ---- reference SQL (DuckDB) --------------------------------------------------------------

#: Monthly acquisition cohorts (``cohorts``) over the order fact's common table expressions.
COHORTS_SQL = ORDER_FACT_SQL + """,
active AS (SELECT DISTINCT customer_unique_id, month FROM fo WHERE is_valid AND customer_unique_id IS NOT NULL AND month IS NOT NULL),
firsts AS (SELECT customer_unique_id, min(month) AS cohort_month FROM active GROUP BY customer_unique_id),
cells AS (SELECT f.cohort_month, ((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month))::INTEGER
                 AS months_since_first, count(*) AS active_customers
          FROM active a JOIN firsts f USING (customer_unique_id) GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month),
cohorts AS (SELECT c.cohort_month, c.months_since_first, c.active_customers, s.cohort_size,
                   """ + half_up_sql("c.active_customers", "s.cohort_size", 4) + """::DECIMAL(10,4) AS retention_rate
            FROM cells c JOIN sizes s USING (cohort_month))"""

MART_CUSTOMER_COHORTS_SQL = "WITH " + COHORTS_SQL + "\nSELECT * FROM cohorts"
