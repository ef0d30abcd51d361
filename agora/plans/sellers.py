"""Seller reports over the seller-month mart: leaderboard, totals, lookups and trends.

Ranks are "1 + sellers with strictly greater revenue" (ties share a rank). They are taken
over per-seller aggregates, one row per seller, never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from agora.functions import is_valid_order, mean_double, ratio_double
from agora.operators.ranking import count_greater, rank_desc
from agora.operators.scalars import side_by_side
from agora.plans.facts import SUM

#: Id used to show the defaults of a lookup that finds no seller.
UNKNOWN_SELLER_ID = "00000000000000000000000000000000"
#: Header text when the context does not narrow to one seller.
ALL_SELLERS_LABEL = "All sellers: right-click a seller on Delivery and reviews > Drill through"
#: Seller states that have a regional view.
REGION_ROLES = ("SP", "RJ", "MG")


def _late_rate(late, delivered):
    return ratio_double(late, delivered)


def seller_monthly_enriched(mart: DataFrame) -> DataFrame:
    return mart.withColumns(
        {
            "late_rate": F.when(F.col("delivered_orders") != 0, _late_rate(F.col("late_orders"), F.col("delivered_orders"))),
            "year_month": F.date_format("month", "yyyy-MM"),
        }
    )


def seller_totals(mart: DataFrame) -> DataFrame:
    """Per seller sums; the score is the plain mean of monthly scores (each month weighs the same)."""
    agg = mart.groupBy("seller_id", "seller_state", "seller_city").agg(
        F.sum("orders").alias("orders"),
        F.sum("items").alias("items"),
        F.sum("revenue").cast(SUM).alias("revenue"),
        F.sum("delivered_orders").alias("delivered_orders"),
        F.sum("late_orders").alias("late_orders"),
        mean_double("avg_review_score").alias("avg_review_score"),
    )
    return agg.withColumn(
        "late_rate", F.when(F.col("delivered_orders") != 0, _late_rate(F.col("late_orders"), F.col("delivered_orders")))
    )


def seller_leaderboard(mart: DataFrame) -> DataFrame:
    agg = mart.groupBy("seller_id", "seller_state").agg(
        F.sum("revenue").cast(SUM).alias("revenue"),
        F.sum("late_orders").alias("_late"),
        F.sum("delivered_orders").alias("_delivered"),
    )
    ranked = rank_desc(agg, "revenue", "revenue_rank")
    return ranked.select(
        "seller_id", "seller_state", "revenue", "revenue_rank",
        F.when(F.col("_delivered") != 0, _late_rate(F.col("_late"), F.col("_delivered"))).alias("late_rate"),
    )


def seller_revenue_rank(mart: DataFrame, year: int = 2018) -> DataFrame:
    """Per seller within a year: revenue, late rate, and rank among all sellers that year."""
    rows = mart.filter(F.year("month") == year)
    agg = rows.groupBy("seller_id").agg(
        F.sum("revenue").cast(SUM).alias("seller_revenue"),
        F.sum("late_orders").alias("_late"),
        F.sum("delivered_orders").alias("_delivered"),
    )
    ranked = rank_desc(agg, "seller_revenue", "revenue_rank")
    return ranked.select(
        "seller_id", "seller_revenue",
        F.when(F.col("_delivered") != 0, _late_rate(F.col("_late"), F.col("_delivered"))).alias("seller_late_rate"),
        "revenue_rank",
    )


def top_seller(mart: DataFrame) -> DataFrame:
    """The seller with the highest total revenue; the smallest id wins a tie."""
    totals = mart.groupBy("seller_id").agg(F.sum("revenue").alias("revenue"))
    return totals.orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id")).limit(1).select("seller_id")


def seller_drill_through(mart: DataFrame) -> DataFrame:
    chosen = top_seller(mart)
    return mart.join(chosen, "seller_id", "left_semi").select(
        "seller_id", "month", "orders", "revenue", "late_orders", "avg_review_score"
    )


def seller_trend_dense(mart: DataFrame) -> DataFrame:
    """The top seller's orders, revenue and late orders for every month of the mart, 0 when absent."""
    months = mart.select("month").distinct()
    mine = mart.join(top_seller(mart), "seller_id", "left_semi").select(
        "month", "orders", "revenue", "late_orders"
    )
    out = months.join(mine, "month", "left")
    return out.select(
        "month",
        F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
        F.coalesce("revenue", F.lit(0).cast(SUM)).alias("revenue"),
        F.coalesce("late_orders", F.lit(0).cast("long")).alias("late_orders"),
    )


def top_sellers(totals: DataFrame, n: int = 10) -> DataFrame:
    return totals.orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id")).limit(n).select(
        "seller_id", "seller_state", "revenue", "orders", "avg_review_score"
    )


def late_by_seller_state(mart: DataFrame) -> DataFrame:
    agg = mart.groupBy("seller_state").agg(
        F.sum("late_orders").alias("late_orders"), F.sum("delivered_orders").alias("delivered_orders")
    )
    return agg.withColumn(
        "late_rate", F.when(F.col("delivered_orders") != 0, _late_rate(F.col("late_orders"), F.col("delivered_orders")))
    )


def state_month_pivot(mart: DataFrame) -> DataFrame:
    """Revenue by seller state and month with state subtotals and a grand total (a rollup)."""
    agg = mart.rollup("seller_state", "month").agg(
        F.sum("revenue").cast(SUM).alias("revenue"), F.grouping_id().alias("_g")
    )
    return agg.select("seller_state", "month", "revenue", (F.col("_g") != 0).alias("is_total"))


def seller_scorecard(totals: DataFrame, dim_seller: DataFrame, extra_ids: tuple[str, ...] = (UNKNOWN_SELLER_ID,)) -> DataFrame:
    """Look up sellers by id with defaults when absent; ranks overall and within the state."""
    spark = totals.sparkSession
    extra = spark.createDataFrame([(i,) for i in extra_ids], "lookup_id string")
    lookups = dim_seller.select(F.col("seller_id").alias("lookup_id")).unionByName(extra).distinct()
    found = totals.select(
        F.col("seller_id").alias("lookup_id"), F.col("seller_state").alias("state"),
        F.col("seller_city").alias("city"), "revenue", "orders", "late_rate", "avg_review_score",
        F.lit(True).alias("_found"),
    )
    rows = lookups.join(found, "lookup_id", "left")
    rows = rows.select(
        "lookup_id",
        F.when(F.col("_found"), F.col("state")).otherwise(F.lit("not found")).alias("state"),
        F.when(F.col("_found"), F.col("city")).otherwise(F.lit("")).alias("city"),
        F.when(F.col("_found"), F.col("revenue")).otherwise(F.lit(0).cast(SUM)).alias("revenue"),
        F.when(F.col("_found"), F.col("orders")).otherwise(F.lit(0).cast("long")).alias("orders"),
        "late_rate", "avg_review_score", F.coalesce("_found", F.lit(False)).alias("_found"),
    )
    # Ranks: 1 + sellers of the totals with strictly greater revenue. The looked-up values
    # join the distribution with weight 0, so a default revenue gets a rank too.
    vals = totals.select(F.col("seller_state").alias("_s"), F.col("revenue").alias("_r"), F.lit(1).alias("_c"))
    vals = vals.unionByName(rows.select(F.col("state").alias("_s"), F.col("revenue").alias("_r"), F.lit(0).alias("_c")))
    overall = count_greater(vals, "_r", "_greater", F.col("_c"))
    in_state = count_greater(vals, "_r", "_greater_s", F.col("_c"), group=("_s",))
    rows = rows.join(overall.select("_r", "_greater"), rows["revenue"].eqNullSafe(overall["_r"]), "left").drop("_r")
    rows = rows.join(
        in_state.select("_s", "_r", "_greater_s"),
        rows["state"].eqNullSafe(in_state["_s"]) & rows["revenue"].eqNullSafe(in_state["_r"]),
        "left",
    ).drop("_s", "_r")
    return rows.select(
        "lookup_id", "state", "city", "revenue", "orders", "late_rate", "avg_review_score",
        (1 + F.col("_greater")).cast("int").alias("rank_overall"),
        (1 + F.col("_greater_s")).cast("int").alias("rank_in_state"),
    )


def seller_risk_flags(totals: DataFrame, late_limit: float = 0.1, score_floor: float = 3.5) -> DataFrame:
    late = F.coalesce(F.col("late_rate") > late_limit, F.lit(False))
    score = F.coalesce(F.col("avg_review_score") < score_floor, F.lit(False))
    return totals.select("seller_id", late.alias("late_flag"), score.alias("score_flag"), (late | score).alias("at_risk"))


def selected_seller_label(mart: DataFrame) -> DataFrame:
    """Per seller state: the seller id and state when exactly one seller is in context."""
    agg = mart.groupBy("seller_state").agg(F.countDistinct("seller_id").alias("_n"), F.min("seller_id").alias("_id"))
    label = F.when(
        F.col("_n") == 1, F.concat(F.lit("Seller "), F.col("_id"), F.lit("  ·  "), F.col("seller_state"))
    ).otherwise(F.lit(ALL_SELLERS_LABEL))
    return agg.select("seller_state", label.alias("label"))


def seller_region_view(
    dim_seller: DataFrame, mart: DataFrame, fct_order_items: DataFrame, fct_orders: DataFrame,
    roles: tuple[str, ...] = REGION_ROLES,
) -> DataFrame:
    """What a regional role sees: its sellers, their mart and item revenue; order totals
    stay unfiltered because the seller filter does not reach the order fact."""
    spark = dim_seller.sparkSession
    role_df = F.broadcast(spark.createDataFrame([(r,) for r in roles], "role string"))
    sellers = dim_seller.join(role_df, dim_seller["state"] == role_df["role"], "inner")
    n_sellers = sellers.groupBy("role").agg(F.count(F.lit(1)).alias("sellers"))
    mart_rev = mart.join(role_df, mart["seller_state"] == role_df["role"], "inner").groupBy("role").agg(
        F.sum("revenue").cast(SUM).alias("mart_revenue")
    )
    item_rev = (
        fct_order_items.join(sellers.select("seller_sk", "role"), "seller_sk", "inner")
        .groupBy("role")
        .agg(F.sum("item_revenue").cast(SUM).alias("item_revenue"))
    )
    order_rev = fct_orders.filter(is_valid_order()).agg(F.sum("gross_revenue").cast(SUM).alias("order_revenue"))
    out = role_df.join(n_sellers, "role", "left").join(mart_rev, "role", "left").join(item_rev, "role", "left")
    out = out.withColumn("order_revenue", order_rev.scalar())
    return out.select(
        "role", F.coalesce("sellers", F.lit(0).cast("long")).alias("sellers"), "mart_revenue", "item_revenue",
        "order_revenue",
    )


def report_total_check(mart: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """The seller mart's revenue equals the order revenue of valid orders to the cent."""
    a = mart.agg(F.sum("revenue").cast(SUM).alias("seller_revenue"))
    b = fct_orders.filter(is_valid_order()).agg(F.sum("gross_revenue").cast(SUM).alias("revenue"))
    j = side_by_side(a, b)
    diff = (F.col("seller_revenue") - F.col("revenue")).cast(DecimalType(23, 2))
    return j.select(
        "seller_revenue", "revenue", diff.alias("difference"),
        F.coalesce(F.round(diff, 2) == 0, F.lit(False)).alias("ok"),
    )
