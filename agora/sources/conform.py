"""Conforming source rows on read: padded zip prefixes and blank text as NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions import pad_zip


def blank_to_null(c: str):
    return F.when(F.trim(F.col(c)) != "", F.col(c))


def conform_location(df: DataFrame) -> DataFrame:
    """Zip prefix padded to five digits when it lost leading zeros; blank city and state
    become NULL. Applies to sellers and customers alike."""
    return df.withColumns(
        {"zip_code_prefix": pad_zip("zip_code_prefix"), "city": blank_to_null("city"), "state": blank_to_null("state")}
    )


def orders_without_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose person has no customer row: the order-to-person link check."""
    return orders.filter(F.col("customer_unique_id").isNotNull()).join(
        customers.select("customer_unique_id"), "customer_unique_id", "left_anti"
    )
