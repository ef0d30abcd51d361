"""A referentially closed sample of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.schemas import TABLES
from agora.sources.changelog import read_table


def closed_sample(logs: dict[str, DataFrame], n: int = 1500, seed: int = 7) -> dict[str, DataFrame]:
    """Every person with more than one zip prefix plus ``n`` others in a seeded order,
    and every row they reach through keys: their orders, those orders' items, payments and
    surveys, the products and sellers the items name; the translation table whole.

    The others are the ``n`` smallest ``md5(seed, id)`` values, a top-k that needs no
    global sort of all people.
    """
    customers = logs["customers"]
    zips = customers.groupBy("customer_unique_id").agg(F.countDistinct("zip_code_prefix").alias("_zips"))
    movers = zips.filter(F.col("_zips") > 1).select("customer_unique_id")
    others = (
        zips.filter(F.col("_zips") <= 1)
        .withColumn("_draw", F.md5(F.concat(F.lit(f"{seed}|"), F.col("customer_unique_id"))))
        .orderBy("_draw", "customer_unique_id")
        .limit(n)
        .select("customer_unique_id")
    )
    people = movers.unionByName(others)
    orders = logs["order_headers"].join(people, "customer_unique_id", "left_semi")
    order_ids = orders.select("order_id").distinct()
    items = logs["order_items"].join(order_ids, "order_id", "left_semi")
    return {
        "customers": customers.join(people, "customer_unique_id", "left_semi"),
        "order_headers": orders,
        "order_items": items,
        "order_payments": logs["order_payments"].join(order_ids, "order_id", "left_semi"),
        "order_reviews": logs["order_reviews"].join(order_ids, "order_id", "left_semi"),
        "products": logs["products"].join(items.select("product_id").distinct(), "product_id", "left_semi"),
        "sellers": logs["sellers"].join(items.select("seller_id").distinct(), "seller_id", "left_semi"),
        "category_translation": logs["category_translation"],
    }


def write_sample(sample: dict[str, DataFrame], out_dir: str) -> None:
    """Write each sampled table as ``out_dir/<table>.parquet`` (the source layout)."""
    for name, df in sample.items():
        df.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}.parquet")


def sample_counts(spark, out_dir: str) -> DataFrame:
    """Rows and distinct keys per written sample table."""
    parts = []
    for name, spec in TABLES.items():
        df = read_table(spark, out_dir, spec)
        keys = F.countDistinct(*spec.key) if len(spec.key) > 1 else F.countDistinct(spec.key[0])
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), keys.alias("keys")).select(F.lit(name).alias("table_name"), "rows", "keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
