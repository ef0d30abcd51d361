"""Calendar, product and seller dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions import date_key, surrogate_key
from agora.plans.staging import STG_SELLERS_SQL


def dim_date(spark: SparkSession, start: date = date(2016, 1, 1), end: date = date(2019, 12, 31)) -> DataFrame:
    """One row per calendar day in ``[start, end]`` with ``yyyymmdd`` key and names.

    ``day_of_week`` is ISO (Monday 1 .. Sunday 7). The table has one row per day of the
    calendar span, independent of the data volume.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )
    dow = (F.weekday("date") + 1).cast("int")
    return days.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.date_format("date", "MMM").alias("month_name"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
        F.trunc("date", "month").alias("month_start"),
        dow.alias("day_of_week"),
        F.date_format("date", "EEE").alias("day_name"),
        dow.isin(6, 7).alias("is_weekend"),
    )


def dim_product(stg_products: DataFrame) -> DataFrame:
    """Hashed product key, category, original category, photos, weight and volume."""
    return stg_products.select(
        surrogate_key("product_id").alias("product_sk"),
        "product_id", "category", "category_pt", "photos_qty", "weight_g",
        (F.col("length_cm") * F.col("height_cm") * F.col("width_cm")).cast("int").alias("volume_cm3"),
    )


def dim_seller(stg_sellers: DataFrame) -> DataFrame:
    """Hashed seller key and normalized location."""
    return stg_sellers.select(
        surrogate_key("seller_id").alias("seller_sk"), "seller_id", "zip_code_prefix", "city", "state"
    )


# ---- reference SQL (DuckDB) --------------------------------------------------------------

DIM_SELLER_SQL = "SELECT md5(seller_id) AS seller_sk, * FROM (" + STG_SELLERS_SQL + ")"
