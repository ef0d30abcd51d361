"""What was known at a past moment: open orders at the end of each day, and a seller's record at each purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.plans import temporal
from agora.plans.facts import CURRENT_ROWS_SQL, with_delivery_metrics

#: Statuses after which nothing is left to do for an order.
CLOSED_STATUSES = ("delivered", "canceled", "unavailable")
RECORD = ("earlier_orders", "delivered_orders", "late_orders", "_score", "_scores")


def daily_order_backlog(order_log: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Open and overdue orders per status at the end of every day between the first purchase and the last event.

    A version counts from the day it was written until the day of the next one. Versions with the
    same days are summed before the days are listed, so their number doesn't follow that of orders.
    """
    bounds = temporal.timeline_bounds(orders, reviews).select(F.to_date("start_at"), F.to_date("end_at")).first()
    first, last = (F.lit(b).cast("date") for b in bounds)
    # What is written at midnight belongs to the day that ends then.
    day_of = lambda t: F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), t))
    following = F.lead("updated_at").over(Window.partitionBy("order_id").orderBy("updated_at"))
    versions = order_log.dropDuplicates(["order_id", "updated_at"]).withColumn("_next", following)
    is_open = F.col("order_status").isNotNull() & ~F.col("order_status").isin(*CLOSED_STATUSES)
    versions = versions.filter(is_open).select(
        "order_status", "purchased_at", "estimated_delivery_date", F.greatest(day_of(F.col("updated_at")), first).alias("_from"),
        F.coalesce(F.least(F.date_sub(day_of(F.col("_next")), 1), last), last).alias("_to"),
    )
    opened = versions.withColumns({"_open": F.lit(1), "_overdue": F.lit(0)})
    overdue = versions.filter(F.col("estimated_delivery_date").isNotNull()).withColumns({
        "_from": F.greatest("_from", "estimated_delivery_date"), "purchased_at": F.lit(None).cast("timestamp_ntz"), "_open": F.lit(0), "_overdue": F.lit(1),
    })
    spans = opened.unionByName(overdue).filter(F.col("_from") <= F.col("_to")).groupBy("order_status", "_from", "_to").agg(
        F.sum("_open").alias("_open"), F.sum("_overdue").alias("_overdue"), F.min("purchased_at").alias("_oldest")
    )
    days = spans.withColumn("day", F.explode(F.sequence("_from", "_to")))
    return days.groupBy("day", "order_status").agg(
        F.sum("_open").alias("open_orders"), F.sum("_overdue").alias("overdue_orders"), F.min("_oldest").alias("oldest_purchase")
    )


def seller_record_at_purchase(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each order and seller: the seller's earlier orders, deliveries and scores known before the purchase.

    Running totals are taken within each seller's day and then over days, so that a seller with
    very many orders is spread over tasks.
    """
    dated = with_delivery_metrics(orders).filter(F.col("purchased_at").isNotNull())
    pairs = items.filter(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    sales = pairs.join(dated.select("order_id", "purchased_at", "delivered_customer_at", "is_delivered", "is_late"), "order_id")
    answers = reviews.select("review_id", "order_id", "score").join(temporal.review_visibility(reviews, orders), ["review_id", "order_id"])
    answers = answers.filter(F.col("score").isNotNull() & F.col("answer_visible_at").isNotNull()).select("order_id", "score", "answer_visible_at")

    def events(rows: DataFrame, at: str, **counts) -> DataFrame:
        known = {name: F.lit(0) for name in RECORD} | counts
        return rows.select("seller_id", F.greatest("purchased_at", at).alias("_at"), *[c.cast("long").alias(n) for n, c in known.items()])

    one = F.lit(1)
    seen = events(sales, "purchased_at", earlier_orders=one).unionByName(
        events(sales.filter(F.col("delivered_customer_at").isNotNull()), "delivered_customer_at", delivered_orders=one, late_orders=F.col("is_late").cast("int"))
    ).unionByName(events(sales.join(answers, "order_id"), "answer_visible_at", _score=F.col("score"), _scores=one))

    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    totals = lambda rows, w, suffix: [F.coalesce(F.sum(n).over(before(w)), F.lit(0)).alias(n + suffix) for n in RECORD]
    instants = seen.groupBy("seller_id", F.to_date("_at").alias("_day"), "_at").agg(*[F.sum(n).alias(n) for n in RECORD])
    days = instants.groupBy("seller_id", "_day").agg(*[F.sum(n).alias(n) for n in RECORD])
    within = instants.select("seller_id", "_day", "_at", *totals(instants, Window.partitionBy("seller_id", "_day").orderBy("_at"), ""))
    earlier = days.select("seller_id", "_day", *totals(days, Window.partitionBy("seller_id").orderBy("_day"), "_past"))
    record = within.join(earlier, ["seller_id", "_day"]).select(
        "seller_id", F.col("_at").alias("purchased_at"), *[(F.col(n) + F.col(f"{n}_past")).alias(n) for n in RECORD]
    )
    return sales.select("order_id", "seller_id", "purchased_at").join(record, ["seller_id", "purchased_at"]).select(
        "order_id", "seller_id", *RECORD[:3], F.try_divide(F.col("_score").cast("double"), F.col("_scores").cast("double")).alias("mean_score")
    )


# ---- reference SQL (DuckDB) --------------------------------------------------------------

_ANSWERS_SQL = CURRENT_ROWS_SQL + """,
answers AS (
  SELECT r.order_id, r.score, CASE WHEN r.answered_at IS NOT NULL THEN greatest(r.answered_at, r.sent_at, o.purchased_at) END AS seen
  FROM cur_reviews r LEFT JOIN cur_orders o USING (order_id))"""

DAILY_ORDER_BACKLOG_SQL = "WITH " + _ANSWERS_SQL + """,
bounds AS (
  SELECT (SELECT min(purchased_at) FROM cur_orders)::DATE AS a,
         greatest((SELECT max(greatest(purchased_at, approved_at, delivered_carrier_at, delivered_customer_at)) FROM cur_orders),
                  (SELECT max(seen) FROM answers))::DATE AS b),
days AS (SELECT unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS day FROM bounds),
states AS (
  SELECT d.day, h.* FROM days d JOIN order_headers h ON h.updated_at <= d.day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY d.day, h.order_id ORDER BY h.updated_at DESC) = 1)
SELECT day, order_status, count(*) AS open_orders, count(*) FILTER (estimated_delivery_date <= day) AS overdue_orders,
       min(purchased_at) AS oldest_purchase
FROM states WHERE order_status NOT IN ('delivered', 'canceled', 'unavailable') GROUP BY day, order_status"""

SELLER_RECORD_AT_PURCHASE_SQL = "WITH " + _ANSWERS_SQL + """,
sales AS (
  SELECT DISTINCT o.order_id, i.seller_id, o.purchased_at AS p, o.order_status, o.delivered_customer_at AS d, o.estimated_delivery_date AS e
  FROM cur_items i JOIN cur_orders o USING (order_id) WHERE i.seller_id IS NOT NULL AND o.purchased_at IS NOT NULL),
counts AS (
  SELECT s.order_id, s.seller_id, count(x.order_id) AS earlier_orders, count(*) FILTER (x.d < s.p) AS delivered_orders,
         count(*) FILTER (x.d < s.p AND x.d::DATE > x.e) AS late_orders
  FROM sales s LEFT JOIN sales x ON x.seller_id = s.seller_id AND x.p < s.p GROUP BY ALL),
scores AS (
  SELECT s.order_id, s.seller_id, avg(a.score) AS mean_score
  FROM sales s JOIN sales x ON x.seller_id = s.seller_id AND x.p < s.p JOIN answers a ON a.order_id = x.order_id AND a.seen < s.p GROUP BY ALL)
SELECT order_id, seller_id, earlier_orders, delivered_orders, late_orders, mean_score FROM counts LEFT JOIN scores USING (order_id, seller_id)"""
