"""Staging projections over the current state of each source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions import text_or_null, title_case
from agora.functions.columns import title_case_sql
from pyspark.sql.types import DecimalType

from agora.schemas import ORDER_HEADERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, SELLERS


def _with_load_time(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the business columns plus ``_loaded_at`` when the input carries it."""
    extra = ["_loaded_at"] if "_loaded_at" in df.columns else []
    return df.select(*cols, *extra)


def stg_orders(orders: DataFrame) -> DataFrame:
    return _with_load_time(orders, ORDER_HEADERS.column_names)


def stg_order_items(items: DataFrame) -> DataFrame:
    """Items with ``item_revenue = price + freight_value`` (NULL if either part is NULL)."""
    out = _with_load_time(items, ORDER_ITEMS.column_names)
    return out.withColumn(
        "item_revenue", (F.col("price") + F.col("freight_value")).cast(DecimalType(13, 2))
    )


def stg_payments(payments: DataFrame) -> DataFrame:
    return _with_load_time(payments, ORDER_PAYMENTS.column_names)


def stg_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Category in English when translated, else the original name, else ``'unknown'``.

    The match is exact (case and blanks count). Spark broadcasts the translations where their
    size allows it.
    """
    tr = translation.select(
        F.col("category_name").alias("_tr_name"), F.col("category_name_english").alias("_tr_english")
    )
    joined = products.join(tr, products["category_name"] == tr["_tr_name"], "left")
    return _with_load_time(
        joined.select(
            "product_id",
            F.coalesce("_tr_english", "category_name", F.lit("unknown")).alias("category"),
            F.col("category_name").alias("category_pt"),
            "photos_qty", "weight_g", "length_cm", "height_cm", "width_cm",
            *(["_loaded_at"] if "_loaded_at" in products.columns else []),
        ),
        ["product_id", "category", "category_pt", "photos_qty", "weight_g", "length_cm", "height_cm", "width_cm"],
    )


def stg_reviews(reviews: DataFrame) -> DataFrame:
    """Comment title and message trimmed of U+0020 spaces; empty texts become NULL."""
    out = _with_load_time(reviews, ORDER_REVIEWS.column_names)
    return out.withColumns(
        {"comment_title": text_or_null("comment_title"), "comment_message": text_or_null("comment_message")}
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """City in title case, state upper case, zip as stored."""
    out = _with_load_time(sellers, SELLERS.column_names)
    return out.withColumns({"city": title_case("city"), "state": F.upper("state")})



# ---- reference SQL (DuckDB) --------------------------------------------------------------

STG_PRODUCTS_SQL = """WITH cur_products AS (
  SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1)
SELECT p.product_id, coalesce(t.category_name_english, p.category_name, 'unknown') AS category, p.category_name AS category_pt,
       p.photos_qty, p.weight_g, p.length_cm, p.height_cm, p.width_cm
FROM cur_products p LEFT JOIN category_translation t ON p.category_name = t.category_name"""

STG_REVIEWS_SQL = """WITH cur_reviews AS (
  SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY updated_at DESC) = 1)
SELECT review_id, order_id, score, nullif(trim(comment_title, ' '), '') AS comment_title,
       nullif(trim(comment_message, ' '), '') AS comment_message, sent_at, answered_at
FROM cur_reviews"""

STG_SELLERS_SQL = """WITH cur_sellers AS (
  SELECT * FROM sellers QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY updated_at DESC) = 1)
SELECT seller_id, zip_code_prefix, """ + title_case_sql("city") + """ AS city, upper(state) AS state FROM cur_sellers"""
