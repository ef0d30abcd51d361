"""Change logs rebuilt from a static export that holds only final states.

An order passed its stages at the times it carries, so its final row tells every version
that its source wrote on the way. The rebuilt tables have the layout of captured change logs
and can be loaded, replayed and read as of an instant like them. Each version is created,
changed and committed in business time. What has no business time, such as an order without
a purchase time or a product that was never sold, has no place in the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.plans import history, temporal
from agora.plans.facts import CURRENT_ROWS_SQL
from agora.schemas import CHANGE_LOGS


def _instants(*times: str) -> F.Column:
    """One row per distinct non-NULL time."""
    return F.explode(F.array_distinct(F.array_compact(F.array(*times))))


def order_versions(orders: DataFrame) -> DataFrame:
    """Every order's state at each instant at which it reached a stage (``changed_at``).

    The status is the furthest stage reached by then and, in the last version, the final one.
    """
    reached = temporal.milestone_reach(orders)
    rows = orders.filter(F.col("purchased_at").isNotNull()).join(reached, "order_id")
    rows = rows.withColumn("changed_at", _instants("reach_purchase", "reach_approved", "reach_carrier", "reach_delivered"))
    by_then = lambda stage: F.col(f"reach_{stage}") <= F.col("changed_at")
    status = (
        F.when(F.col("changed_at") == F.col("last_event_at"), F.col("order_status"))
        .when(by_then("delivered"), "delivered").when(by_then("carrier"), "shipped").when(by_then("approved"), "approved").otherwise("created")
    )
    return rows.select(
        "order_id", "changed_at", "customer_id", "customer_unique_id", status.alias("order_status"), "purchased_at",
        F.when(by_then("approved"), F.col("approved_at")).alias("approved_at"),
        F.when(by_then("carrier"), F.col("delivered_carrier_at")).alias("delivered_carrier_at"),
        F.when(by_then("delivered"), F.col("delivered_customer_at")).alias("delivered_customer_at"),
        "estimated_delivery_date",
    )


def survey_versions(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """A survey when it became visible, without its answer, and when it was answered."""
    seen = temporal.review_visibility(reviews, orders).select("review_id", "order_id", "visible_at", "answer_visible_at")
    rows = reviews.join(seen, ["review_id", "order_id"]).withColumn("changed_at", _instants("visible_at", "answer_visible_at"))
    is_last = F.col("changed_at") == F.greatest("visible_at", "answer_visible_at")
    answer = ("score", "comment_title", "comment_message", "answered_at")
    return rows.withColumns({c: F.when(is_last, F.col(c)) for c in answer}).withColumn("created_at", F.least("visible_at", "answer_visible_at"))


def rebuild(current: dict[str, DataFrame], addresses: DataFrame) -> dict[str, DataFrame]:
    """Change logs of the seven changing tables from their final rows.

    Items and payments enter with their order, products and sellers with their first sale.
    ``addresses`` are rows of the customer table, one for each address a person gave; each holds
    from the purchase that introduced it.
    """
    orders = current["order_headers"]
    bought = orders.filter(F.col("purchased_at").isNotNull()).select("order_id", F.col("purchased_at").alias("changed_at"))
    sold = temporal.first_seen(current["order_items"], orders).filter(F.col("first_sold_at").isNotNull())
    first_sale = lambda kind: sold.filter(F.col("entity") == kind).select(F.col("entity_id").alias(f"{kind}_id"), F.col("first_sold_at").alias("changed_at"))
    moved = history.address_versions(addresses).withColumns({"changed_at": F.col("effective_at"), "address_updated_at": F.col("effective_at")})
    versions = {
        "order_headers": order_versions(orders).withColumn("created_at", F.col("purchased_at")),
        "order_items": current["order_items"].join(bought, "order_id"),
        "order_payments": current["order_payments"].join(bought, "order_id"),
        "order_reviews": survey_versions(current["order_reviews"], orders),
        "customers": moved.withColumn("created_at", F.min("changed_at").over(Window.partitionBy(history.PERSON))),
        "sellers": current["sellers"].join(first_sale("seller"), "seller_id"),
        "products": current["products"].join(first_sale("product"), "product_id"),
    }
    once = ("order_items", "order_payments", "sellers", "products")
    changed = F.col("changed_at")
    return {
        name: rows.select(
            *CHANGE_LOGS[name].column_names, (changed if name in once else F.col("created_at")).alias("created_at"),
            changed.alias("updated_at"), changed.alias("committed_at"),
        )
        for name, rows in versions.items()
    }


# ---- reference SQL (DuckDB) --------------------------------------------------------------

CHANGE_LOG_REBUILD_SQL = "WITH " + CURRENT_ROWS_SQL + """,
reached AS (
  SELECT *, purchased_at AS p,
         CASE WHEN approved_at IS NOT NULL THEN greatest(purchased_at, approved_at) END AS a,
         CASE WHEN delivered_carrier_at IS NOT NULL THEN greatest(purchased_at, approved_at, delivered_carrier_at) END AS c,
         CASE WHEN delivered_customer_at IS NOT NULL
              THEN greatest(purchased_at, approved_at, delivered_carrier_at, delivered_customer_at) END AS d
  FROM cur_orders WHERE purchased_at IS NOT NULL),
instants AS (
  SELECT order_id, p AS t FROM reached UNION SELECT order_id, a FROM reached WHERE a IS NOT NULL
  UNION SELECT order_id, c FROM reached WHERE c IS NOT NULL UNION SELECT order_id, d FROM reached WHERE d IS NOT NULL)
SELECT order_id, t AS changed_at, customer_id, customer_unique_id,
       CASE WHEN t = greatest(p, a, c, d) THEN order_status WHEN d <= t THEN 'delivered' WHEN c <= t THEN 'shipped'
            WHEN a <= t THEN 'approved' ELSE 'created' END AS order_status,
       purchased_at, CASE WHEN a <= t THEN approved_at END AS approved_at,
       CASE WHEN c <= t THEN delivered_carrier_at END AS delivered_carrier_at,
       CASE WHEN d <= t THEN delivered_customer_at END AS delivered_customer_at, estimated_delivery_date
FROM reached JOIN instants USING (order_id)"""
