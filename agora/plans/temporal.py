"""Business-time views of the data: lifecycle milestones, survey visibility, state as of
an instant, change sets between instants, and the bounds of the timeline."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions import key_text
from agora.operators.scalars import side_by_side
from agora.operators.versions import apply_changes, change_set, change_sets, newest_per_key, state_as_of
from agora.plans.facts import CURRENT_ROWS_SQL
from agora.schemas import CHANGE_LOGS, ORDER_HEADERS

END_OF_TIME = datetime(9999, 12, 31, 23, 59, 59)


def milestone_reach(orders: DataFrame) -> DataFrame:
    """When each lifecycle stage was actually reached: a running maximum over purchase,
    approval, carrier and delivery times. A missing stage stays NULL and does not block
    later ones."""
    p, a, c, d = (F.col(x) for x in ("purchased_at", "approved_at", "delivered_carrier_at", "delivered_customer_at"))
    out = orders.select(
        "order_id",
        p.alias("reach_purchase"),
        F.when(a.isNotNull(), F.greatest(p, a)).alias("reach_approved"),
        F.when(c.isNotNull(), F.greatest(p, a, c)).alias("reach_carrier"),
        F.when(d.isNotNull(), F.greatest(p, a, c, d)).alias("reach_delivered"),
    )
    return out.withColumn(
        "last_event_at", F.greatest("reach_purchase", "reach_approved", "reach_carrier", "reach_delivered")
    )


def order_state_as_of(order_log: DataFrame, t: datetime) -> DataFrame:
    """Each order's newest version updated by ``t``; stage times not yet shown stay NULL."""
    return state_as_of(order_log, ORDER_HEADERS.key, t).select(
        "order_id", "customer_unique_id", "order_status", "purchased_at", "approved_at", "delivered_carrier_at",
        "delivered_customer_at", "estimated_delivery_date", "updated_at",
    )


def review_visibility(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """When a survey and its answer became visible.

    Answers dated before sending are lifted to the sent time; a survey sent before its
    order's purchase becomes visible at the purchase.
    """
    o = orders.select("order_id", F.col("purchased_at").alias("_purchased_at"))
    j = reviews.join(o, "order_id", "left")
    fix = F.when(F.col("answered_at").isNotNull(), F.greatest("answered_at", "sent_at"))
    return j.select(
        "review_id", "order_id", "sent_at",
        fix.alias("answered_fix"),
        F.greatest("sent_at", "_purchased_at").alias("visible_at"),
    ).withColumn(
        "answer_visible_at", F.when(F.col("answered_fix").isNotNull(), F.greatest("answered_fix", "visible_at"))
    )


def review_state_as_of(reviews: DataFrame, orders: DataFrame, t: datetime) -> DataFrame:
    """Surveys visible at ``t``; score, comments and answer time hidden until answered."""
    vis = review_visibility(reviews, orders).select("review_id", "order_id", "visible_at", "answer_visible_at")
    j = reviews.join(vis, ["review_id", "order_id"], "inner").filter(F.col("visible_at") <= F.lit(t))
    shown = F.col("answer_visible_at") <= F.lit(t)
    return j.select(
        "review_id", "order_id",
        F.when(shown, F.col("score")).alias("score"),
        F.when(shown, F.col("comment_title")).alias("comment_title"),
        F.when(shown, F.col("comment_message")).alias("comment_message"),
        "sent_at",
        F.when(shown, F.col("answered_at")).alias("answered_at"),
    )


def first_seen(items: DataFrame, orders: DataFrame) -> DataFrame:
    """First sale time of every product and seller (all statuses); never-sold ids are absent.

    The time is NULL for an id that was sold only in orders without a purchase time.
    """
    j = items.select("order_id", "product_id", "seller_id").join(
        orders.select("order_id", "purchased_at"), "order_id", "inner"
    )
    pairs = j.select(
        F.explode(
            F.array(
                F.struct(F.lit("product").alias("entity"), F.col("product_id").alias("entity_id")),
                F.struct(F.lit("seller").alias("entity"), F.col("seller_id").alias("entity_id")),
            )
        ).alias("e"),
        "purchased_at",
    ).select("e.entity", "e.entity_id", "purchased_at")
    return pairs.filter(F.col("entity_id").isNotNull()).groupBy("entity", "entity_id").agg(
        F.min("purchased_at").alias("first_sold_at")
    )


def timeline_bounds(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """First purchase, and the last order milestone or survey answer visibility."""
    m = milestone_reach(orders).agg(F.min("reach_purchase").alias("start_at"), F.max("last_event_at").alias("_o_end"))
    r = review_visibility(reviews, orders).agg(F.max("answer_visible_at").alias("_r_end"))
    return side_by_side(m, r).select("start_at", F.greatest("_o_end", "_r_end").alias("end_at"))


def versions_of(logs: dict[str, DataFrame]) -> DataFrame:
    """All change logs as one table of (table_name, key_text, updated_at, row_hash)."""
    parts = []
    for name, log in logs.items():
        spec = CHANGE_LOGS[name]
        parts.append(
            log.select(
                F.lit(name).alias("table_name"), key_text(*spec.key).alias("key_text"), "updated_at",
                F.xxhash64(*spec.column_names).alias("row_hash"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


VKEY = ["table_name", "key_text"]


def changes_between(logs: dict[str, DataFrame], a: datetime, b: datetime) -> DataFrame:
    """Rows of every table changed in ``(a, b]``, each in its state at ``b``."""
    return change_set(versions_of(logs), VKEY, a, b).select("table_name", "key_text", "updated_at")


def random_cuts(n: int, start: datetime, end: datetime, seed: int) -> list[datetime]:
    """``n`` sorted instants drawn uniformly (to the second) between ``start`` and ``end``."""
    rng = random.Random(seed)
    span = int((end - start).total_seconds())
    return sorted(start + timedelta(seconds=rng.randrange(span)) for _ in range(n))


def change_replay_equivalence(logs: dict[str, DataFrame], cuts: list[datetime]) -> DataFrame:
    """Replay change sets over consecutive windows from an empty state and compare the
    result with one jump to the newest version per key, per table.

    The log is read once for all windows, so the work does not grow with their number.
    """
    versions = versions_of(logs)
    bounds = [datetime(1, 1, 1), *cuts, END_OF_TIME]
    state = apply_changes(versions.limit(0), change_sets(versions, VKEY, bounds), VKEY)
    jump = newest_per_key(versions, VKEY)
    s = state.select(*VKEY, F.col("updated_at").alias("_su"), F.col("row_hash").alias("_sh"), F.lit(1).alias("_in_s"))
    j = jump.select(*VKEY, F.col("updated_at").alias("_ju"), F.col("row_hash").alias("_jh"))
    cmp = s.join(j, VKEY, "full")
    differs = ~(F.col("_su").eqNullSafe(F.col("_ju")) & F.col("_sh").eqNullSafe(F.col("_jh")))
    names = versions.sparkSession.createDataFrame([(n,) for n in logs], "table_name string")
    per = cmp.groupBy("table_name").agg(
        F.count("_in_s").alias("rows"), F.count(F.when(differs, 1)).alias("mismatches")
    )
    return names.join(per, "table_name", "left").select(
        "table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("mismatches", F.lit(0)).cast("long").alias("mismatches"),
    )


# ---- reference SQL (DuckDB) --------------------------------------------------------------

MILESTONE_REACH_SQL = "WITH " + CURRENT_ROWS_SQL + """,
m AS (SELECT order_id, purchased_at AS reach_purchase,
        CASE WHEN approved_at IS NOT NULL THEN greatest(purchased_at, approved_at) END AS reach_approved,
        CASE WHEN delivered_carrier_at IS NOT NULL THEN greatest(purchased_at, approved_at, delivered_carrier_at) END AS reach_carrier,
        CASE WHEN delivered_customer_at IS NOT NULL
             THEN greatest(purchased_at, approved_at, delivered_carrier_at, delivered_customer_at) END AS reach_delivered
      FROM cur_orders)
SELECT *, greatest(reach_purchase, reach_approved, reach_carrier, reach_delivered) AS last_event_at FROM m"""

ORDER_STATE_AS_OF_SQL = """SELECT order_id, customer_unique_id, order_status, purchased_at, approved_at, delivered_carrier_at,
       delivered_customer_at, estimated_delivery_date, updated_at
FROM order_headers WHERE updated_at <= TIMESTAMP '2017-11-24 12:00:00'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1"""

FIRST_SEEN_SQL = "WITH " + CURRENT_ROWS_SQL + """
SELECT 'product' AS entity, i.product_id AS entity_id, min(o.purchased_at) AS first_sold_at
FROM cur_items i JOIN cur_orders o USING (order_id) WHERE i.product_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'seller', i.seller_id, min(o.purchased_at)
FROM cur_items i JOIN cur_orders o USING (order_id) WHERE i.seller_id IS NOT NULL GROUP BY 2"""

REVIEW_VISIBILITY_SQL = "WITH " + CURRENT_ROWS_SQL + """,
v AS (SELECT r.review_id, r.order_id, r.sent_at,
        CASE WHEN r.answered_at IS NOT NULL THEN greatest(r.answered_at, r.sent_at) END AS answered_fix,
        CASE WHEN o.purchased_at IS NULL THEN r.sent_at ELSE greatest(r.sent_at, o.purchased_at) END AS visible_at
      FROM cur_reviews r LEFT JOIN cur_orders o USING (order_id))
SELECT *, CASE WHEN answered_fix IS NOT NULL THEN greatest(answered_fix, visible_at) END AS answer_visible_at FROM v"""

_CHANGED = """SELECT '{t}' AS table_name, {k} AS key_text, updated_at FROM {t}
WHERE updated_at <= TIMESTAMP '2018-03-08 00:00:00'
QUALIFY row_number() OVER (PARTITION BY {p} ORDER BY updated_at DESC) = 1 AND updated_at > TIMESTAMP '2018-03-01 00:00:00'"""

CHANGES_BETWEEN_SQL = "\nUNION ALL\n".join(
    _CHANGED.format(t=t, k=k, p=p) for t, k, p in (
        ("order_headers", "order_id", "order_id"),
        ("order_items", "order_id || '|' || order_item_id", "order_id, order_item_id"),
        ("order_payments", "order_id || '|' || payment_sequential", "order_id, payment_sequential"),
        ("order_reviews", "review_id || '|' || order_id", "review_id, order_id"),
        ("customers", "customer_unique_id", "customer_unique_id"),
        ("sellers", "seller_id", "seller_id"),
        ("products", "product_id", "product_id"),
    )
)
