"""What changed in the seller mart after each load run, for consumers that keep a copy of it.

Any number of runs is worked out in one pass. An order adds to the months of its sellers from
the run that loaded it until the run that changed it, its items, its surveys or a seller. So
each state of an order adds its numbers at its first run and takes them back at the next
state's. Running totals per seller and month then give the mart after every run. Orders are
small and totals have at most one row per run, so no task holds a large group.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from agora.functions import is_valid_order
from agora.operators.versions import newest_per_key
from agora.plans.facts import SUM, with_delivery_metrics
from agora.plans.load import LOOKBACK, replay_table
from agora.plans.marts import order_mean_scores
from agora.plans.schedule import RunSchedule
from agora.schemas import CHANGE_LOGS

MART_KEY = ("seller_id", "month")
MEASURES = ("orders", "items", "revenue", "delivered_orders", "late_orders", "avg_review_score")
#: Totals that add up over orders and from which the measures follow.
TOTALS = ("orders", "items", "revenue", "priced_orders", "delivered_orders", "late_orders", "score", "scored_orders")


def _lifetimes(applied: DataFrame, key) -> DataFrame:
    """Applied versions with ``_from``, the run that loaded them, and ``_until``, the run that replaced them."""
    following = F.lead("run_no").over(Window.partitionBy(*key).orderBy("run_no"))
    return applied.withColumns({"_from": F.col("run_no"), "_until": following}).drop("run_no")


def _at(states: DataFrame, versions: DataFrame) -> DataFrame:
    """Versions in force at each state of their order."""
    alive = (F.col("_from") <= F.col("run_no")) & (F.col("_until").isNull() | (F.col("run_no") < F.col("_until")))
    return states.join(versions, "order_id").filter(alive).drop("_from", "_until")


def order_contributions(applied: dict[str, DataFrame]) -> DataFrame:
    """What each state of an order adds to each of its sellers, with the run it begins at and the next one's."""
    lives = {name: _lifetimes(applied[name], CHANGE_LOGS[name].key) for name in ("order_headers", "order_items", "order_reviews")}
    known = applied["sellers"].groupBy("seller_id").agg(F.min("run_no").alias("_known"))
    items = lives["order_items"].join(known, "seller_id").withColumn("_from", F.greatest("_from", "_known"))
    items = items.filter(F.col("_until").isNull() | (F.col("_from") < F.col("_until")))
    lives["order_items"] = items.select("order_id", "seller_id", (F.col("price") + F.col("freight_value")).alias("_revenue"), "_from", "_until")

    begins = None
    for versions in lives.values():
        part = versions.select("order_id", F.explode(F.array_compact(F.array("_from", "_until"))).alias("run_no"))
        begins = part if begins is None else begins.unionByName(part)
    states = begins.distinct().withColumn("next_run", F.lead("run_no").over(Window.partitionBy("order_id").orderBy("run_no")))

    headers = _at(states, with_delivery_metrics(lives["order_headers"])).filter(is_valid_order() & F.col("purchased_at").isNotNull())
    headers = headers.select("order_id", "run_no", "next_run", F.trunc(F.to_date("purchased_at"), "month").alias("month"), "is_delivered", "is_late")
    sold = _at(states.drop("next_run"), lives["order_items"]).groupBy("order_id", "run_no", "seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("_revenue").cast(SUM).alias("_revenue")
    )
    surveys = _at(states.drop("next_run"), lives["order_reviews"].select("order_id", "score", "_from", "_until"))
    state_id = F.struct("order_id", "run_no")
    scores = order_mean_scores(surveys.select(state_id.alias("order_id"), "score")).select("order_id.order_id", "order_id.run_no", "order_score")
    flag = lambda condition: F.when(condition, 1).otherwise(0).cast("long")
    return headers.join(sold, ["order_id", "run_no"]).join(scores, ["order_id", "run_no"], "left").select(
        "order_id", "seller_id", "month", "run_no", "next_run", F.lit(1).cast("long").alias("orders"), "items",
        F.coalesce("_revenue", F.lit(0)).cast(SUM).alias("revenue"), flag(F.col("_revenue").isNotNull()).alias("priced_orders"),
        flag(F.col("is_delivered")).alias("delivered_orders"), flag(F.col("is_delivered") & F.col("is_late")).alias("late_orders"),
        F.coalesce("order_score", F.lit(0)).cast(DecimalType(20, 12)).alias("score"), flag(F.col("order_score").isNotNull()).alias("scored_orders"),
    )


def seller_mart_feed(logs: dict[str, DataFrame], schedule: RunSchedule, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Inserted, updated and deleted rows of the seller mart per run of ``schedule``, from an empty start.

    A row that is gone has NULL measures. A change of the seller's address alone gives no row.
    """
    applied = {n: replay_table(logs[n], CHANGE_LOGS[n], schedule, lookback)[0] for n in ("order_headers", "order_items", "order_reviews", "sellers")}
    added = order_contributions(applied)
    taken = added.filter(F.col("next_run").isNotNull()).withColumn("run_no", F.col("next_run")).withColumns({t: -F.col(t) for t in TOTALS})
    changes = added.unionByName(taken).groupBy(*MART_KEY, "run_no").agg(*[F.sum(t).alias(t) for t in TOTALS])

    runs = Window.partitionBy(*MART_KEY).orderBy("run_no")
    so_far = runs.rowsBetween(Window.unboundedPreceding, 0)
    kinds = {"revenue": SUM, "score": DecimalType(30, 12)}
    totals = changes.select(*MART_KEY, "run_no", *[F.sum(t).over(so_far).cast(kinds.get(t, "long")).alias(t) for t in TOTALS])
    mean = F.try_divide(F.col("score"), F.col("scored_orders").cast(DecimalType(20, 0)))
    measures = {
        **{m: F.col(m) for m in MEASURES[:-1]}, "revenue": F.when(F.col("priced_orders") > 0, F.col("revenue")),
        "avg_review_score": F.round(F.round(mean, 9), 2).cast(DecimalType(10, 2)),
    }
    row = F.when(F.col("orders") > 0, F.struct(*[c.alias(m) for m, c in measures.items()]))
    rows = totals.select(*MART_KEY, "run_no", row.alias("_row")).withColumn("_before", F.lag("_row").over(runs))
    change = F.when(F.col("_before").isNull(), "insert").when(F.col("_row").isNull(), "delete").otherwise("update")
    return rows.filter(~F.col("_row").eqNullSafe(F.col("_before"))).select(
        schedule.cutoff_col(F.col("run_no")).alias("cutoff"), *MART_KEY, change.alias("change"), *[F.col(f"_row.{m}").alias(m) for m in MEASURES]
    )


def mart_from_feed(feed: DataFrame) -> DataFrame:
    """The measures of the seller mart after the last change in ``feed``."""
    return newest_per_key(feed, MART_KEY, version="cutoff").filter(F.col("change") != "delete").drop("cutoff", "change")
