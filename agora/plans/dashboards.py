"""Dashboard cards: headline totals, monthly revenue, categories, states, delivery, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from agora.functions import exact_mean, is_valid_order, percent
from agora.functions.columns import half_up_sql
from agora.plans.facts import CURRENT_ROWS_SQL, ORDER_FACT_SQL, SUM, by_state
from agora.plans.marts import COHORTS_SQL


def _valid(fct_orders: DataFrame) -> DataFrame:
    return fct_orders.filter(is_valid_order())


def _calendar(dim_date: DataFrame) -> DataFrame:
    """The calendar is one row per day of a fixed span, so it is always broadcast."""
    return F.broadcast(dim_date.select(F.col("date_key").alias("purchase_date_key"), "month_start"))


def total_revenue(fct_orders: DataFrame) -> DataFrame:
    return _valid(fct_orders).agg(F.sum("gross_revenue").cast(SUM).alias("revenue"))


def order_count(fct_orders: DataFrame) -> DataFrame:
    return _valid(fct_orders).agg(F.count(F.lit(1)).alias("orders"))


def avg_order_value_with_items(fct_orders: DataFrame) -> DataFrame:
    """Mean revenue of valid orders that have items (itemless orders left out)."""
    return _valid(fct_orders).filter(F.col("item_count") > 0).agg(
        exact_mean("gross_revenue", 2).alias("avg_order_value")
    )


def repeat_customer_share(fct_orders: DataFrame) -> DataFrame:
    """Percent of people with a valid order who have a valid order numbered above one."""
    v = _valid(fct_orders)
    return v.agg(
        percent(
            F.countDistinct(F.when(F.col("customer_order_number") > 1, F.col("customer_unique_id"))),
            F.countDistinct("customer_unique_id"),
        ).alias("repeat_pct")
    )


def revenue_by_month(fct_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    v = _valid(fct_orders).join(_calendar(dim_date), "purchase_date_key", "inner")
    return v.groupBy(F.col("month_start").alias("month")).agg(
        F.sum("gross_revenue").cast(SUM).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def top_categories(fct_order_items: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` categories by item revenue of valid orders; ties by category name."""
    items = fct_order_items.filter(is_valid_order()).join(
        dim_product.select("product_sk", "category"), "product_sk", "inner"
    )
    agg = items.groupBy("category").agg(F.sum("item_revenue").cast(SUM).alias("revenue"))
    return agg.orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()).limit(n)


def revenue_by_state(fct_orders: DataFrame) -> DataFrame:
    v = by_state(_valid(fct_orders))
    return v.groupBy("state").agg(F.sum("gross_revenue").cast(SUM).alias("revenue"))


def payment_mix(fct_payments: DataFrame) -> DataFrame:
    return fct_payments.groupBy("payment_type").agg(F.sum("payment_value").cast(SUM).alias("value"))


def cohort_matrix(cohorts: DataFrame, months: int = 12) -> DataFrame:
    """One row per cohort: size and retention percent for offsets 1..``months``."""
    pct = F.round(F.col("retention_rate") * F.lit(100), 2).cast(DecimalType(10, 2))
    cells = [F.max(F.when(F.col("months_since_first") == m, pct)).alias(f"m{m}") for m in range(1, months + 1)]
    return cohorts.groupBy("cohort_month").agg(F.max("cohort_size").alias("customers"), *cells).select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort"), "customers", *[f"m{m}" for m in range(1, months + 1)]
    )


def retention_curve(cohorts: DataFrame, months: int = 12) -> DataFrame:
    """Summed retention per offset. Cohorts without a row at an offset leave its denominator,
    so the curve reads high by design."""
    rows = cohorts.filter(F.col("months_since_first").between(1, months))
    return rows.groupBy(F.col("months_since_first").alias("month_n")).agg(
        percent(F.sum("active_customers"), F.sum("cohort_size"), scale=3).alias("retention_pct")
    )


def multi_order_customers(fct_orders: DataFrame) -> DataFrame:
    """People with two or more orders of any status; NULL ids form one group."""
    per_person = fct_orders.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
    return per_person.agg(F.count(F.when(F.col("n") > 1, 1)).alias("customers"))


def _delivered(fct_orders: DataFrame) -> DataFrame:
    return fct_orders.filter(F.col("is_delivered"))


def late_rate_by_month(fct_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    d = _delivered(fct_orders).join(_calendar(dim_date), "purchase_date_key", "inner")
    return d.groupBy(F.col("month_start").alias("month")).agg(
        percent(F.count(F.when(F.col("is_late"), 1)), F.count(F.lit(1))).alias("late_pct"),
        exact_mean("delivery_days", 1, precision=12).alias("avg_delivery_days"),
    )


def delay_bucket(delay_days: str = "delay_days"):
    d = F.col(delay_days)
    return (
        F.when(d <= -10, "1. 10+ days early")
        .when(d <= 0, "2. on time")
        .when(d <= 7, "3. 1-7 days late")
        .otherwise("4. 8+ days late")
    )


def review_score_by_delay(fct_orders: DataFrame, fct_reviews: DataFrame) -> DataFrame:
    d = _delivered(fct_orders).select("order_id", "delay_days")
    r = fct_reviews.filter(F.col("score").isNotNull()).select("order_id", "score")
    j = d.join(r, "order_id", "inner").withColumn("delay_bucket", delay_bucket())
    return j.groupBy("delay_bucket").agg(
        exact_mean("score", 2, precision=10, input_scale=0).alias("avg_score"), F.count(F.lit(1)).alias("reviews")
    )


def late_delivery_pct(fct_orders: DataFrame) -> DataFrame:
    return _delivered(fct_orders).agg(
        percent(F.count(F.when(F.col("is_late"), 1)), F.count(F.lit(1))).alias("late_pct")
    )


def exact_median(values: DataFrame, column: str) -> DataFrame:
    """Exact interpolated median of a decimal column, as a double.

    Values are counted per distinct value (map-side combined), then a running count over
    the sorted distinct values finds the one or two middle values. Work and memory grow
    with the number of distinct values, not rows.
    """
    counts = values.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    ordered = Window.orderBy("v")
    ranked = counts.withColumns(
        {"cum": F.sum("c").over(ordered.rowsBetween(Window.unboundedPreceding, 0)), "n": F.sum("c").over(Window.partitionBy())}
    )
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    picked = ranked.agg(
        F.min(F.when(F.col("cum") >= lo, F.col("v"))).alias("_lo"), F.min(F.when(F.col("cum") >= hi, F.col("v"))).alias("_hi")
    )
    return picked.select(((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias("median"))


def median_delivery_days(fct_orders: DataFrame) -> DataFrame:
    """Exact interpolated median of delivery days over delivered orders."""
    return exact_median(_delivered(fct_orders), "delivery_days").withColumnRenamed("median", "median_days")


def late_rate_by_state(fct_orders: DataFrame, min_orders: int = 100) -> DataFrame:
    d = by_state(_delivered(fct_orders))
    agg = d.groupBy("state").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("is_late"), 1)).alias("_late")
    )
    return agg.filter(F.col("_n") >= min_orders).select("state", percent("_late", "_n").alias("late_pct"))


def approx_delivery_quantiles(fct_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per purchase month with a mergeable sketch;
    rank error is at most ``n / accuracy``."""
    d = _delivered(fct_orders).filter(F.col("delivery_days").isNotNull())
    d = d.withColumn("month", F.trunc(F.to_date("purchased_at"), "month"))
    q = F.percentile_approx(F.col("delivery_days").cast("double"), [0.5, 0.9], accuracy)
    agg = d.groupBy("month").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("month", "n", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))


def approx_active_customers(fct_orders: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct people per (month, customer state) with HyperLogLog++.

    The estimate is capped by the exact order count, which bounds distinct people.
    """
    v = by_state(_valid(fct_orders))
    v = v.withColumn("month", F.trunc(F.to_date("purchased_at"), "month"))
    agg = v.groupBy("month", "state").agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("customer_unique_id", rsd).alias("_approx")
    )
    return agg.select("month", "state", "orders", F.least("_approx", "orders").cast("long").alias("approx_customers"))


# ---- reference SQL (DuckDB) --------------------------------------------------------------

_FO = "WITH " + ORDER_FACT_SQL + "\n"

TOTAL_REVENUE_SQL = _FO + "SELECT sum(gross_revenue)::DECIMAL(22,2) AS revenue FROM fo WHERE is_valid"

ORDER_COUNT_SQL = _FO + "SELECT count(*) AS orders FROM fo WHERE is_valid"

AVG_ORDER_VALUE_WITH_ITEMS_SQL = _FO + (
    "SELECT " + half_up_sql("sum(gross_revenue * 100)", "count(*) * 100", 2)
    + "::DECIMAL(22,2) AS avg_order_value FROM fo WHERE is_valid AND item_count > 0"
)

REPEAT_CUSTOMER_SHARE_SQL = _FO + (
    "SELECT " + half_up_sql(
        "100 * count(DISTINCT CASE WHEN customer_order_number > 1 THEN customer_unique_id END)",
        "count(DISTINCT customer_unique_id)", 2,
    ) + "::DECIMAL(10,2) AS repeat_pct FROM fo WHERE is_valid"
)

REVENUE_BY_MONTH_SQL = _FO + """SELECT month, sum(gross_revenue)::DECIMAL(22,2) AS revenue, count(*) AS orders
FROM fo WHERE is_valid AND purchased_at >= TIMESTAMP '2016-01-01' AND purchased_at < TIMESTAMP '2020-01-01' GROUP BY month"""

TOP_CATEGORIES_SQL = "WITH " + CURRENT_ROWS_SQL + """,
cats AS (SELECT p.product_id, coalesce(t.category_name_english, p.category_name, 'unknown') AS category
         FROM cur_products p LEFT JOIN category_translation t ON p.category_name = t.category_name)
SELECT c.category, sum(i.price + i.freight_value)::DECIMAL(22,2) AS revenue
FROM cur_items i JOIN cur_orders o USING (order_id) JOIN cats c ON i.product_id = c.product_id
WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
GROUP BY c.category ORDER BY revenue DESC NULLS LAST, c.category LIMIT 10"""

PAYMENT_MIX_SQL = "WITH " + CURRENT_ROWS_SQL + """
SELECT p.payment_type, sum(p.payment_value)::DECIMAL(22,2) AS value FROM cur_payments p JOIN cur_orders o USING (order_id)
GROUP BY p.payment_type"""

MULTI_ORDER_CUSTOMERS_SQL = _FO + """SELECT count(*) FILTER (WHERE n > 1) AS customers
FROM (SELECT customer_unique_id, count(*) AS n FROM fo GROUP BY customer_unique_id)"""

LATE_RATE_BY_MONTH_SQL = _FO + "SELECT month, " + half_up_sql("100 * count(*) FILTER (WHERE is_late)", "count(*)", 2) + (
    "::DECIMAL(10,2) AS late_pct, " + half_up_sql("sum(delivery_days * 100)", "100 * count(delivery_days)", 1)
    + "::DECIMAL(12,1) AS avg_delivery_days FROM fo_days WHERE is_delivered AND purchased_at >= TIMESTAMP '2016-01-01' "
    "AND purchased_at < TIMESTAMP '2020-01-01' GROUP BY month"
)

REVIEW_SCORE_BY_DELAY_SQL = _FO + """SELECT CASE WHEN f.delay_days <= -10 THEN '1. 10+ days early' WHEN f.delay_days <= 0 THEN '2. on time'
  WHEN f.delay_days <= 7 THEN '3. 1-7 days late' ELSE '4. 8+ days late' END AS delay_bucket,
  """ + half_up_sql("sum(r.score)", "count(*)", 2) + """::DECIMAL(10,2) AS avg_score, count(*) AS reviews
FROM fo f JOIN cur_reviews r USING (order_id) WHERE f.is_delivered AND r.score IS NOT NULL GROUP BY delay_bucket"""

LATE_DELIVERY_PCT_SQL = _FO + "SELECT " + half_up_sql("100 * count(*) FILTER (WHERE is_late)", "count(*)", 2) + (
    "::DECIMAL(10,2) AS late_pct FROM fo WHERE is_delivered"
)

MEDIAN_DELIVERY_DAYS_SQL = _FO + (
    "SELECT quantile_cont(delivery_days, 0.5)::DOUBLE AS median_days FROM fo_days WHERE is_delivered AND delivery_days IS NOT NULL"
)

COHORT_MATRIX_SQL = "WITH " + COHORTS_SQL + "\nSELECT strftime(cohort_month, '%Y-%m') AS cohort, max(cohort_size) AS customers, " + ", ".join(
    f"max(CASE WHEN months_since_first = {m} THEN round(retention_rate * 100, 2) END)::DECIMAL(10,2) AS m{m}" for m in range(1, 13)
) + " FROM cohorts GROUP BY cohort_month"

RETENTION_CURVE_SQL = "WITH " + COHORTS_SQL + "\nSELECT months_since_first AS month_n, " + half_up_sql(
    "100 * sum(active_customers)", "sum(cohort_size)", 3
) + "::DECIMAL(10,3) AS retention_pct FROM cohorts WHERE months_since_first BETWEEN 1 AND 12 GROUP BY months_since_first"
