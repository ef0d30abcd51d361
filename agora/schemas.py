"""Table specs: typed columns and primary keys of the marketplace source tables.

Seven of the eight source tables arrive as change logs: each row is one captured version
of a source row, with ``created_at`` (first insert), ``updated_at`` (change time, the
version) and ``committed_at`` (when the version became readable).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TS = TimestampNTZType()
MONEY = DecimalType(12, 2)
MONEY_SUM = DecimalType(22, 2)

#: Order statuses the source system may set, in lifecycle order.
ORDER_STATUSES = (
    "created", "approved", "invoiced", "processing", "shipped", "delivered", "canceled", "unavailable",
)
#: Payment types the source system may set.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
#: Statuses that make an order invalid for sales reporting.
INVALID_STATUSES = ("canceled", "unavailable")

CHANGE_COLUMNS = (
    StructField("created_at", TS),
    StructField("updated_at", TS),
    StructField("committed_at", TS),
)
LINEAGE_COLUMNS = (
    StructField("_src_created_at", TS),
    StructField("_src_updated_at", TS),
    StructField("_loaded_at", TimestampType()),
    StructField("_run_id", StringType()),
)


def _fields(*pairs: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in pairs])


@dataclass(frozen=True)
class TableSpec:
    """Name, primary key and business columns of one source table."""

    name: str
    key: tuple[str, ...]
    columns: StructType
    change_log: bool = True

    @property
    def column_names(self) -> list[str]:
        return [f.name for f in self.columns.fields]

    @property
    def source_schema(self) -> StructType:
        """Schema of the table as stored: business columns plus change-capture times."""
        extra = CHANGE_COLUMNS if self.change_log else ()
        return StructType(list(self.columns.fields) + list(extra))

    @property
    def raw_schema(self) -> StructType:
        """Schema of the loaded raw table: business columns plus lineage stamps."""
        return StructType(list(self.columns.fields) + list(LINEAGE_COLUMNS))


S, I = StringType(), IntegerType()

CATEGORY_TRANSLATION = TableSpec(
    "category_translation", ("category_name",),
    _fields(("category_name", S), ("category_name_english", S)), change_log=False,
)
SELLERS = TableSpec(
    "sellers", ("seller_id",),
    _fields(("seller_id", S), ("zip_code_prefix", S), ("city", S), ("state", S)),
)
PRODUCTS = TableSpec(
    "products", ("product_id",),
    _fields(
        ("product_id", S), ("category_name", S), ("name_length", I), ("description_length", I),
        ("photos_qty", I), ("weight_g", I), ("length_cm", I), ("height_cm", I), ("width_cm", I),
    ),
)
CUSTOMERS = TableSpec(
    "customers", ("customer_unique_id",),
    _fields(
        ("customer_unique_id", S), ("zip_code_prefix", S), ("city", S), ("state", S),
        ("address_updated_at", TS),
    ),
)
ORDER_HEADERS = TableSpec(
    "order_headers", ("order_id",),
    _fields(
        ("order_id", S), ("customer_id", S), ("customer_unique_id", S), ("order_status", S),
        ("purchased_at", TS), ("approved_at", TS), ("delivered_carrier_at", TS),
        ("delivered_customer_at", TS), ("estimated_delivery_date", DateType()),
    ),
)
ORDER_ITEMS = TableSpec(
    "order_items", ("order_id", "order_item_id"),
    _fields(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_at", TS), ("price", MONEY), ("freight_value", MONEY),
    ),
)
ORDER_PAYMENTS = TableSpec(
    "order_payments", ("order_id", "payment_sequential"),
    _fields(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S), ("installments", I),
        ("payment_value", MONEY),
    ),
)
ORDER_REVIEWS = TableSpec(
    "order_reviews", ("review_id", "order_id"),
    _fields(
        ("review_id", S), ("order_id", S), ("score", ShortType()), ("comment_title", S),
        ("comment_message", S), ("sent_at", TS), ("answered_at", TS),
    ),
)

#: The seven change logs, in load order.
CHANGE_LOGS: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (ORDER_HEADERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, CUSTOMERS, SELLERS, PRODUCTS)
}
#: All eight source tables.
TABLES: dict[str, TableSpec] = {**CHANGE_LOGS, CATEGORY_TRANSLATION.name: CATEGORY_TRANSLATION}
