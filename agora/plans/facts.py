"""Order, item, payment and survey facts.

Children (items, payments) are aggregated per order before they are joined, so an order
never fans out; all joins are on ``order_id`` and share one hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from agora.functions import date_key, month_start, seconds_between, surrogate_key
from agora.functions.columns import half_up_sql
from agora.operators.sequence import sequence_number

SUM = DecimalType(22, 2)
FCT_ORDERS_COLUMNS = [
    "order_id", "customer_sk", "customer_unique_id", "purchase_date_key", "order_status", "purchased_at",
    "approved_at", "delivered_carrier_at", "delivered_customer_at", "estimated_delivery_date", "item_count",
    "seller_count", "items_value", "freight_value", "gross_revenue", "payment_value", "is_delivered",
    "delivery_days", "delay_days", "is_late", "customer_order_number", "is_first_order", "cohort_month",
]
FCT_ORDER_ITEMS_COLUMNS = [
    "order_id", "order_item_id", "product_sk", "seller_sk", "purchase_date_key", "order_status",
    "shipping_limit_at", "price", "freight_value", "item_revenue",
]
FCT_PAYMENTS_COLUMNS = [
    "order_id", "payment_sequential", "purchase_date_key", "payment_type", "installments", "payment_value",
]
FCT_REVIEWS_COLUMNS = [
    "review_id", "order_id", "sent_date_key", "score", "is_answered", "has_comment", "sent_at", "answered_at",
    "response_hours",
]


def _max_loaded(df: DataFrame) -> list[Column]:
    return [F.max("_loaded_at").alias("_loaded_at")] if "_loaded_at" in df.columns else []


def item_totals(items: DataFrame) -> DataFrame:
    """Per order: items, distinct sellers, price, freight and gross revenue."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.countDistinct("seller_id").alias("seller_count"),
        F.sum("price").cast(SUM).alias("items_value"),
        F.sum("freight_value").cast(SUM).alias("freight_value"),
        F.sum(F.col("price") + F.col("freight_value")).cast(SUM).alias("gross_revenue"),
        *[c.alias("_items_loaded_at") for c in _max_loaded(items)],
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(SUM).alias("payment_value"),
        *[c.alias("_payments_loaded_at") for c in _max_loaded(payments)],
    )


ITEM_TOTALS = {"item_count": "long", "seller_count": "long", "items_value": SUM, "freight_value": SUM, "gross_revenue": SUM}
PAYMENT_TOTALS = {"payment_value": SUM}


def with_rollup(orders: DataFrame, items: DataFrame | None, payments: DataFrame | None) -> DataFrame:
    """Orders with the totals of the given children; a missing child gives 0. Orphan children are ignored."""
    out, zeros = orders, {}
    if items is not None:
        out, zeros = out.join(item_totals(items), "order_id", "left"), zeros | ITEM_TOTALS
    if payments is not None:
        out, zeros = out.join(payment_totals(payments), "order_id", "left"), zeros | PAYMENT_TOTALS
    return out.withColumns({name: F.coalesce(name, F.lit(0).cast(kind)) for name, kind in zeros.items()})


def order_rollup(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    return with_rollup(orders.select("order_id"), items, payments).select(
        "order_id", "item_count", "seller_count", "items_value", "freight_value", "gross_revenue", "payment_value"
    )


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Delivered flag, delivery days (2 places), delay against the promise, late flag."""
    delivered_date = F.to_date("delivered_customer_at")
    secs = seconds_between("purchased_at", "delivered_customer_at").cast(DecimalType(20, 0))
    return orders.withColumns(
        {
            "is_delivered": F.coalesce(
                (F.col("order_status") == "delivered") & F.col("delivered_customer_at").isNotNull(), F.lit(False)
            ),
            "delivery_days": F.round(secs / F.lit(86400), 2).cast(DecimalType(12, 2)),
            "delay_days": F.datediff(delivered_date, F.col("estimated_delivery_date")).cast("int"),
            "is_late": F.coalesce(delivered_date > F.col("estimated_delivery_date"), F.lit(False)),
        }
    )


def delivery_metrics(orders: DataFrame) -> DataFrame:
    return with_delivery_metrics(orders).select("order_id", "is_delivered", "delivery_days", "delay_days", "is_late")


def with_order_sequence(orders: DataFrame) -> DataFrame:
    """Each person's order number by (purchase time, nulls last; order id), all statuses.

    Numbering is split by purchase day so that one very active account does not land in
    a single task; ``cohort_month`` is the month of the person's first purchase.
    """
    numbered = sequence_number(
        orders,
        group=["customer_unique_id"],
        order=[F.col("purchased_at").asc_nulls_last(), F.col("order_id").asc()],
        bucket=F.to_date("purchased_at"),
        out="customer_order_number",
        first_bucket="_first_day",
    )
    return numbered.withColumns(
        {
            "is_first_order": F.col("customer_order_number") == 1,
            "cohort_month": F.trunc("_first_day", "month"),
        }
    ).drop("_first_day")


def customer_order_sequence(orders: DataFrame) -> DataFrame:
    return with_order_sequence(orders).select(
        "order_id", "customer_unique_id", "customer_order_number", "is_first_order", "cohort_month"
    )


def with_customer_version(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Attach the address version in force at purchase: ``valid_from <= t < valid_to``.

    An equi-join on the person with a range condition; NULL ``valid_to`` is open-ended.
    AQE splits the partition of a very active person on the order side.
    """
    d = dim_customer.select(
        F.col("customer_unique_id").alias("_d_person"),
        F.col("customer_sk"),
        F.col("state").alias("customer_state"),
        F.col("city").alias("customer_city"),
        F.col("valid_from").alias("_d_from"),
        F.col("valid_to").alias("_d_to"),
    )
    cond = (
        (orders["customer_unique_id"] == d["_d_person"])
        & (d["_d_from"] <= orders["purchased_at"])
        & (d["_d_to"].isNull() | (orders["purchased_at"] < d["_d_to"]))
    )
    return orders.join(d, cond, "left").drop("_d_person", "_d_from", "_d_to")


def by_state(orders: DataFrame) -> DataFrame:
    """Orders whose customer had a known address at purchase, with its ``state``."""
    return orders.filter(F.col("customer_sk").isNotNull()).withColumn("state", F.col("customer_state"))


def point_in_time_join(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return with_customer_version(orders, dim_customer).select(
        "order_id", "customer_unique_id", "purchased_at", "customer_sk",
        F.col("customer_state").alias("state"), F.col("customer_city").alias("city"),
    )


def order_layers(
    orders: DataFrame, items: DataFrame | None = None, payments: DataFrame | None = None,
    dim_customer: DataFrame | None = None, sequence: bool = False,
) -> DataFrame:
    """Orders with delivery metrics and date key, plus only the layers that are asked for.

    ``items`` adds item totals, ``payments`` payment totals, ``sequence`` the customer's order
    numbers and ``dim_customer`` the address version at purchase with its state. A join or a
    window can't be pruned from a plan, so a report that needs no layer should not pay for it.
    """
    base = with_delivery_metrics(with_rollup(orders, items, payments))
    if sequence:
        base = with_order_sequence(base)
    if dim_customer is not None:
        base = with_customer_version(base, dim_customer)
    return base.withColumn("purchase_date_key", date_key("purchased_at"))


def fct_orders(orders: DataFrame, items: DataFrame, payments: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Order fact: attributes, rollups, delivery metrics, customer sequence, address version.

    ``_loaded_at`` is the newest load time of the order and its children when the inputs
    carry load times (raw tables), else NULL.
    """
    base = order_layers(orders, items, payments, dim_customer, sequence=True)
    loads = [c for c in ("_loaded_at", "_items_loaded_at", "_payments_loaded_at") if c in base.columns]
    loaded = F.greatest(*[F.col(c) for c in loads]) if len(loads) > 1 else (
        F.col(loads[0]) if loads else F.lit(None).cast("timestamp")
    )
    return base.select(*FCT_ORDERS_COLUMNS, loaded.alias("_loaded_at"))


def fct_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items of known orders, with hashed keys and the order's current status and date key."""
    o = orders.select(
        "order_id", date_key("purchased_at").alias("purchase_date_key"), "order_status",
        *([F.col("_loaded_at").alias("_order_loaded_at")] if "_loaded_at" in orders.columns else []),
    )
    joined = items.join(o, "order_id", "inner")
    loads = [F.col(c) for c in ("_loaded_at", "_order_loaded_at") if c in joined.columns]
    loaded = F.greatest(*loads) if len(loads) > 1 else (loads[0] if loads else F.lit(None).cast("timestamp"))
    return joined.select(
        "order_id", "order_item_id",
        surrogate_key("product_id").alias("product_sk"),
        surrogate_key("seller_id").alias("seller_sk"),
        "purchase_date_key", "order_status", "shipping_limit_at", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).cast(DecimalType(13, 2)).alias("item_revenue"),
        loaded.alias("_loaded_at"),
    )


def fct_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments of known orders with the order's purchase date key; values as stored."""
    o = orders.select("order_id", date_key("purchased_at").alias("purchase_date_key"))
    joined = payments.join(o, "order_id", "inner")
    loaded = F.col("_loaded_at") if "_loaded_at" in payments.columns else F.lit(None).cast("timestamp")
    return joined.select(*FCT_PAYMENTS_COLUMNS, loaded.alias("_loaded_at"))


def fct_reviews(stg_reviews: DataFrame) -> DataFrame:
    """Surveys: sent-date key, answered and comment flags, response hours (1 place)."""
    secs = seconds_between("sent_at", "answered_at").cast(DecimalType(20, 0))
    loaded = F.col("_loaded_at") if "_loaded_at" in stg_reviews.columns else F.lit(None).cast("timestamp")
    return stg_reviews.select(
        "review_id", "order_id",
        date_key("sent_at").alias("sent_date_key"),
        "score",
        F.col("answered_at").isNotNull().alias("is_answered"),
        F.col("comment_message").isNotNull().alias("has_comment"),
        "sent_at", "answered_at",
        F.round(secs / F.lit(3600), 1).cast(DecimalType(12, 1)).alias("response_hours"),
        loaded.alias("_loaded_at"),
    )


def purchase_month(df: DataFrame, key: str = "purchase_date_key") -> Column:
    """Month start from a ``yyyymmdd`` key."""
    return month_start(F.to_date(F.col(key).cast("string"), "yyyyMMdd"))


# ---- reference SQL (DuckDB, tables registered as views under their names) --------------

def _newest(table: str, key: str) -> str:
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC) = 1"


#: Current rows of every change log, as common table expressions.
CURRENT_ROWS_SQL = f"""
cur_orders AS ({_newest('order_headers', 'order_id')}),
cur_items AS ({_newest('order_items', 'order_id, order_item_id')}),
cur_payments AS ({_newest('order_payments', 'order_id, payment_sequential')}),
cur_reviews AS ({_newest('order_reviews', 'review_id, order_id')}),
cur_products AS ({_newest('products', 'product_id')}),
cur_sellers AS ({_newest('sellers', 'seller_id')}),
cur_customers AS ({_newest('customers', 'customer_unique_id')})"""

#: The order fact without the address version (``fo``), over the current rows.
ORDER_FACT_SQL = CURRENT_ROWS_SQL + """,
item_totals AS (
  SELECT order_id, count(*) AS item_count, count(DISTINCT seller_id) AS seller_count,
         sum(price) AS items_value, sum(freight_value) AS freight_value, sum(price + freight_value) AS gross_revenue
  FROM cur_items GROUP BY order_id),
payment_totals AS (SELECT order_id, sum(payment_value) AS payment_value FROM cur_payments GROUP BY order_id),
fo AS (
  SELECT o.order_id, o.customer_unique_id, o.order_status, o.purchased_at, o.approved_at, o.delivered_carrier_at,
         o.delivered_customer_at, o.estimated_delivery_date,
         (year(o.purchased_at) * 10000 + month(o.purchased_at) * 100 + day(o.purchased_at))::INTEGER AS purchase_date_key,
         date_trunc('month', o.purchased_at)::DATE AS month,
         coalesce(i.item_count, 0) AS item_count, coalesce(i.seller_count, 0) AS seller_count,
         coalesce(i.items_value, 0)::DECIMAL(22,2) AS items_value, coalesce(i.freight_value, 0)::DECIMAL(22,2) AS freight_value,
         coalesce(i.gross_revenue, 0)::DECIMAL(22,2) AS gross_revenue, coalesce(p.payment_value, 0)::DECIMAL(22,2) AS payment_value,
         coalesce(o.order_status = 'delivered' AND o.delivered_customer_at IS NOT NULL, false) AS is_delivered,
         date_diff('second', o.purchased_at, o.delivered_customer_at) AS delivery_seconds,
         (o.delivered_customer_at::DATE - o.estimated_delivery_date)::INTEGER AS delay_days,
         coalesce(o.delivered_customer_at::DATE > o.estimated_delivery_date, false) AS is_late,
         row_number() OVER (PARTITION BY o.customer_unique_id ORDER BY o.purchased_at ASC NULLS LAST, o.order_id) AS customer_order_number,
         date_trunc('month', min(o.purchased_at) OVER (PARTITION BY o.customer_unique_id))::DATE AS cohort_month,
         o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable') AS is_valid
  FROM cur_orders o LEFT JOIN item_totals i USING (order_id) LEFT JOIN payment_totals p USING (order_id)),
fo_days AS (SELECT *, """ + half_up_sql("delivery_seconds", "86400", 2) + """::DECIMAL(12,2) AS delivery_days FROM fo)"""

ORDER_ROLLUP_SQL = "WITH " + ORDER_FACT_SQL + """
SELECT order_id, item_count, seller_count, items_value, freight_value, gross_revenue, payment_value FROM fo"""

DELIVERY_METRICS_SQL = "WITH " + ORDER_FACT_SQL + """
SELECT order_id, is_delivered, delivery_days, delay_days, is_late FROM fo_days"""

CUSTOMER_ORDER_SEQUENCE_SQL = "WITH " + ORDER_FACT_SQL + """
SELECT order_id, customer_unique_id, customer_order_number, customer_order_number = 1 AS is_first_order, cohort_month FROM fo"""

FCT_ORDER_ITEMS_SQL = "WITH " + CURRENT_ROWS_SQL + """
SELECT i.order_id, i.order_item_id, md5(coalesce(i.product_id, '~')) AS product_sk, md5(coalesce(i.seller_id, '~')) AS seller_sk,
       (year(o.purchased_at) * 10000 + month(o.purchased_at) * 100 + day(o.purchased_at))::INTEGER AS purchase_date_key,
       o.order_status, i.shipping_limit_at, i.price, i.freight_value, (i.price + i.freight_value)::DECIMAL(13,2) AS item_revenue
FROM cur_items i JOIN cur_orders o USING (order_id)"""

FCT_PAYMENTS_SQL = "WITH " + CURRENT_ROWS_SQL + """
SELECT p.order_id, p.payment_sequential,
       (year(o.purchased_at) * 10000 + month(o.purchased_at) * 100 + day(o.purchased_at))::INTEGER AS purchase_date_key,
       p.payment_type, p.installments, p.payment_value
FROM cur_payments p JOIN cur_orders o USING (order_id)"""

FCT_REVIEWS_SQL = "WITH " + CURRENT_ROWS_SQL + """
SELECT review_id, order_id, (year(sent_at) * 10000 + month(sent_at) * 100 + day(sent_at))::INTEGER AS sent_date_key, score,
       answered_at IS NOT NULL AS is_answered, nullif(trim(comment_message, ' '), '') IS NOT NULL AS has_comment, sent_at, answered_at,
       """ + half_up_sql("date_diff('second', sent_at, answered_at)", "3600", 1) + """::DECIMAL(12,1) AS response_hours
FROM cur_reviews"""
