"""Data-quality checks and the quality gate.

Every check returns its violating rows (or counts per declared column). The gate reduces
the whole suite to one row per check with a failure count, and is one Spark job: each
check contributes a one-row aggregate and the rows are unioned, so shared models are
scanned through reused exchanges rather than once per check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.plans.facts import CURRENT_ROWS_SQL, ORDER_FACT_SQL
from agora.schemas import ORDER_STATUSES, PAYMENT_TYPES

#: Columns declared not-null, per model.
NOT_NULL = (
    ("stg_orders", "order_status"), ("stg_orders", "order_id"), ("stg_order_items", "order_id"),
    ("stg_order_items", "price"), ("stg_order_items", "freight_value"), ("stg_payments", "payment_value"),
    ("fct_orders", "customer_sk"), ("fct_orders", "purchase_date_key"), ("fct_orders", "gross_revenue"),
    ("fct_orders", "payment_value"), ("fct_order_items", "product_sk"), ("fct_order_items", "seller_sk"),
    ("fct_order_items", "item_revenue"),
)
#: Columns declared unique, per model.
UNIQUE = (
    ("stg_orders", "order_id"), ("stg_products", "product_id"), ("stg_sellers", "seller_id"),
    ("dim_customer", "customer_sk"), ("dim_product", "product_sk"), ("dim_seller", "seller_sk"),
    ("dim_date", "date_key"), ("fct_orders", "order_id"),
)
#: Columns declared non-negative, per model.
NON_NEGATIVE = (
    ("stg_order_items", "price"), ("stg_order_items", "freight_value"), ("stg_payments", "payment_value"),
    ("fct_orders", "gross_revenue"), ("fct_orders", "payment_value"), ("fct_order_items", "item_revenue"),
    ("mart_seller_monthly", "late_orders"),
)
#: Inclusive bounds, per model and column.
BETWEEN = (
    ("stg_reviews", "score", 1, 5), ("fct_reviews", "score", 1, 5), ("fct_payments", "installments", 0, 24),
    ("mart_customer_cohorts", "retention_rate", 0, 1),
)
#: Column tuples that must be unique, per model.
UNIQUE_COMBINATION = (
    ("stg_order_items", ("order_id", "order_item_id")), ("fct_order_items", ("order_id", "order_item_id")),
    ("stg_payments", ("order_id", "payment_sequential")), ("fct_payments", ("order_id", "payment_sequential")),
    ("stg_reviews", ("review_id", "order_id")), ("fct_reviews", ("review_id", "order_id")),
    ("mart_seller_monthly", ("seller_id", "month")), ("mart_customer_cohorts", ("cohort_month", "months_since_first")),
)
#: Accepted values: (check name, model, column, values).
ACCEPTED_VALUES = (
    ("order_status", "stg_orders", "order_status", ORDER_STATUSES),
    ("payment_type", "stg_payments", "payment_type", PAYMENT_TYPES),
)
#: Foreign keys: (child table, column, parent table, parent column).
RELATIONSHIPS = (
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
)
#: Singular checks that only warn.
WARN_CHECKS = ("check_delivered_has_date", "check_review_after_purchase")

Models = Mapping[str, DataFrame]


def _count_rows(df: DataFrame, condition) -> DataFrame:
    return df.agg(F.count(F.when(condition, 1)).alias("violations"))


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _per_column(models: Models, pairs, condition_of) -> DataFrame:
    parts = []
    by_model: dict[str, list[str]] = {}
    for model, column in pairs:
        by_model.setdefault(model, []).append(column)
    for model, columns in by_model.items():
        df = models[model]
        agg = df.agg(*[F.count(F.when(condition_of(column), 1)).alias(column) for column in columns])
        stacked = agg.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in columns])
            ).alias("_v")
        ).select(F.lit(model).alias("model_name"), "_v.column_name", "_v.violations")
        parts.append(stacked)
    return _stack(parts)


def check_not_null(models: Models, pairs=NOT_NULL) -> DataFrame:
    return _per_column(models, pairs, lambda c: F.col(c).isNull())


def check_non_negative(models: Models, pairs=NON_NEGATIVE) -> DataFrame:
    return _per_column(models, pairs, lambda c: F.col(c) < 0)


def check_between(models: Models, bounds=BETWEEN) -> DataFrame:
    parts = [
        models[m].agg(F.count(F.when(~F.col(c).between(lo, hi), 1)).alias("violations")).select(
            F.lit(m).alias("model_name"), F.lit(c).alias("column_name"), "violations"
        )
        for m, c, lo, hi in bounds
    ]
    return _stack(parts)


def check_unique(models: Models, pairs=UNIQUE) -> DataFrame:
    parts = []
    for model, column in pairs:
        v = models[model].filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value"))
        parts.append(
            v.agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1).select(
                F.lit(model).alias("model_name"), F.lit(column).alias("column_name"), "value", "occurrences"
            )
        )
    return _stack(parts)


def check_unique_combination(models: Models, tuples=UNIQUE_COMBINATION) -> DataFrame:
    parts = []
    for model, cols in tuples:
        groups = models[model].groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(F.count(F.when(F.col("_n") > 1, 1)).alias("duplicate_groups")).select(
                F.lit(model).alias("model_name"), "duplicate_groups"
            )
        )
    return _stack(parts)


def check_accepted_values(models: Models, lists=ACCEPTED_VALUES) -> DataFrame:
    parts = []
    for name, model, column, values in lists:
        bad = models[model].filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        parts.append(
            bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("check_name"), "value", "rows"
            )
        )
    return _stack(parts)


def check_relationships(tables: Models, relationships=RELATIONSHIPS) -> DataFrame:
    """Non-NULL foreign keys with no parent, as (relationship, missing value, child rows)."""
    parts = []
    for child, column, parent, parent_column in relationships:
        c = tables[child].filter(F.col(column).isNotNull()).select(F.col(column).alias("_fk"))
        p = tables[parent].select(F.col(parent_column).alias("_fk"))
        missing = c.join(p, "_fk", "left_anti")
        parts.append(
            missing.groupBy("_fk").agg(F.count(F.lit(1)).alias("child_rows")).select(
                F.lit(f"{child}.{column}").alias("relationship"), F.col("_fk").alias("missing_value"), "child_rows"
            )
        )
    return _stack(parts)


def check_cohort_starts_full(cohorts: DataFrame) -> DataFrame:
    return cohorts.filter(
        (F.col("months_since_first") == 0) & ~F.col("active_customers").eqNullSafe(F.col("cohort_size"))
    ).select("cohort_month", "active_customers", "cohort_size")


def check_delivered_has_date(orders: DataFrame) -> DataFrame:
    return orders.filter((F.col("order_status") == "delivered") & F.col("delivered_customer_at").isNull()).select(
        "order_id", "purchased_at"
    )


def check_item_status_matches(fct_order_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    o = fct_orders.select("order_id", F.col("order_status").alias("_order_status"))
    j = fct_order_items.join(o, "order_id", "inner")
    return j.filter(~F.col("order_status").eqNullSafe(F.col("_order_status"))).select(
        "order_id", "order_item_id", F.col("order_status").alias("item_status"), F.col("_order_status").alias("order_status")
    )


def check_one_current_version(dim_customer: DataFrame) -> DataFrame:
    agg = dim_customer.groupBy("customer_unique_id").agg(F.count(F.when(F.col("is_current"), 1)).alias("current_versions"))
    return agg.filter(F.col("current_versions") != 1)


def check_lifecycle_order(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("approved_at") < F.col("purchased_at")).select("order_id", "purchased_at", "approved_at")


def check_revenue_equals_items(fct_orders: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    sums = fct_order_items.groupBy("order_id").agg(F.sum("item_revenue").alias("_s"))
    j = fct_orders.select("order_id", "gross_revenue").join(sums, "order_id", "left")
    item_sum = F.coalesce(F.col("_s"), F.lit(0)).cast("decimal(22,2)")
    return j.withColumn("item_sum", item_sum).filter(~F.col("gross_revenue").eqNullSafe(F.col("item_sum"))).select(
        "order_id", "gross_revenue", "item_sum"
    )


def check_review_after_purchase(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.select("order_id", F.to_date("purchased_at").alias("purchase_date"))
    j = reviews.select("review_id", "order_id", F.to_date("sent_at").alias("sent_date")).join(o, "order_id", "inner")
    return j.filter(F.col("sent_date") < F.col("purchase_date")).select("review_id", "order_id", "sent_date", "purchase_date")


def check_scd2_tiling(dim_customer: DataFrame) -> DataFrame:
    w = Window.partitionBy("customer_unique_id").orderBy("address_effective_at")
    d = dim_customer.withColumn("next_effective_at", F.lead("address_effective_at").over(w))
    return d.filter(~F.col("valid_to").eqNullSafe(F.col("next_effective_at"))).select(
        "customer_sk", "valid_to", "next_effective_at"
    )


def check_score_iff_answered(fct_reviews: DataFrame) -> DataFrame:
    bad = (F.col("is_answered") & F.col("score").isNull()) | (~F.col("is_answered") & F.col("score").isNotNull())
    return fct_reviews.filter(bad).select("review_id", "order_id", "is_answered", "score")


def singular_checks(models: Models) -> dict[str, DataFrame]:
    """The business-rule checks, by name, over built models (``models`` also holds
    ``stg_orders`` and ``stg_reviews``)."""
    return {
        "check_cohort_starts_full": check_cohort_starts_full(models["mart_customer_cohorts"]),
        "check_delivered_has_date": check_delivered_has_date(models["fct_orders"]),
        "check_item_status_matches": check_item_status_matches(models["fct_order_items"], models["fct_orders"]),
        "check_one_current_version": check_one_current_version(models["dim_customer"]),
        "check_lifecycle_order": check_lifecycle_order(models["fct_orders"]),
        "check_revenue_equals_items": check_revenue_equals_items(models["fct_orders"], models["fct_order_items"]),
        "check_review_after_purchase": check_review_after_purchase(models["stg_reviews"], models["stg_orders"]),
        "check_scd2_tiling": check_scd2_tiling(models["dim_customer"]),
        "check_score_iff_answered": check_score_iff_answered(models["fct_reviews"]),
    }


def suite_failures(models: Models, tables: Models) -> DataFrame:
    """Failure count per check: ``check_name``, ``failures``, ``severity``."""
    nn = check_not_null(models).select(
        F.concat_ws(".", "model_name", "column_name", F.lit("not_null")).alias("check_name"),
        F.col("violations").alias("failures"),
    )
    nonneg = check_non_negative(models).select(
        F.concat_ws(".", "model_name", "column_name", F.lit("non_negative")).alias("check_name"),
        F.col("violations").alias("failures"),
    )
    betw = check_between(models).select(
        F.concat_ws(".", "model_name", "column_name", F.lit("between")).alias("check_name"),
        F.col("violations").alias("failures"),
    )
    combos = []
    for model, cols in UNIQUE_COMBINATION:
        part = check_unique_combination(models, ((model, cols),)).select(
            F.lit(f"{model}.{'+'.join(cols)}.unique_combination").alias("check_name"),
            F.col("duplicate_groups").alias("failures"),
        )
        combos.append(part)
    uniq = []
    for model, column in UNIQUE:
        dup = check_unique(models, ((model, column),))
        uniq.append(dup.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(f"{model}.{column}.unique").alias("check_name"), "failures"))
    rels = []
    for rel in RELATIONSHIPS:
        missing = check_relationships(tables, (rel,))
        rels.append(missing.agg(F.coalesce(F.sum("child_rows"), F.lit(0)).cast("long").alias("failures")).select(
            F.lit(f"{rel[0]}.{rel[1]}.relationships").alias("check_name"), "failures"))
    acc = []
    for item in ACCEPTED_VALUES:
        bad = check_accepted_values(models, (item,))
        acc.append(bad.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(f"{item[1]}.{item[2]}.accepted_values").alias("check_name"), "failures"))
    singles = [
        df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")
        for name, df in singular_checks(models).items()
    ]
    allchecks = _stack([nn, nonneg, betw, *combos, *uniq, *rels, *acc, *singles])
    return allchecks.withColumn(
        "severity", F.when(F.col("check_name").isin(*WARN_CHECKS), "warn").otherwise("error")
    ).withColumn("failures", F.col("failures").cast("long"))


def quality_gate(models: Models, tables: Models) -> DataFrame:
    """One row per check with its status, plus a ``gate`` row counting errors."""
    checks = suite_failures(models, tables)
    checks = checks.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))
    ).select("check_name", "failures", "severity", "status")
    gate = checks.agg(F.count(F.when(F.col("status") == "error", 1)).alias("failures")).select(
        F.lit("gate").alias("check_name"), "failures", F.lit("error").alias("severity"),
        F.when(F.col("failures") > 0, "error").otherwise("pass").alias("status"),
    )
    return checks.unionByName(gate)


class QualityGateFailed(RuntimeError):
    """Raised to stop a pipeline run whose checks found errors."""


def enforce(gate_rows: list) -> None:
    """Raise when the gate row of a collected suite result says ``error``."""
    for row in gate_rows:
        if row["check_name"] == "gate" and row["status"] == "error":
            failing = [r["check_name"] for r in gate_rows if r["status"] == "error" and r["check_name"] != "gate"]
            raise QualityGateFailed(f"quality gate failed: {', '.join(failing)}")


def source_freshness(raw_tables: Models, now, warn_after_hours: int = 24) -> DataFrame:
    """Per raw table: newest load time and whether it is older than ``warn_after_hours``."""
    parts = []
    for name, df in raw_tables.items():
        parts.append(df.agg(F.max("_loaded_at").alias("newest_loaded_at")).select(F.lit(name).alias("table_name"), "newest_loaded_at"))
    out = _stack(parts)
    age = F.timestamp_diff("SECOND", F.col("newest_loaded_at"), F.lit(now).cast("timestamp"))
    stale = age > warn_after_hours * 3600
    return out.select(
        "table_name", "newest_loaded_at", F.coalesce(stale, F.lit(True)).alias("is_stale"),
        F.when(F.coalesce(stale, F.lit(True)), "warn").otherwise("pass").alias("status"),
    )



# ---- reference SQL (DuckDB) --------------------------------------------------------------

CHECK_ACCEPTED_VALUES_SQL = "WITH " + CURRENT_ROWS_SQL + """
SELECT 'order_status' AS check_name, order_status AS value, count(*) AS rows FROM cur_orders
WHERE order_status NOT IN ('created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable')
GROUP BY order_status
UNION ALL
SELECT 'payment_type', payment_type, count(*) FROM cur_payments
WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined') GROUP BY payment_type"""

CHECK_RELATIONSHIPS_SQL = "WITH " + CURRENT_ROWS_SQL + """
SELECT 'order_items.order_id' AS relationship, i.order_id AS missing_value, count(*) AS child_rows FROM cur_items i
WHERE i.order_id IS NOT NULL AND i.order_id NOT IN (SELECT order_id FROM cur_orders) GROUP BY 2
UNION ALL
SELECT 'order_items.product_id', i.product_id, count(*) FROM cur_items i
WHERE i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT product_id FROM cur_products) GROUP BY 2
UNION ALL
SELECT 'order_items.seller_id', i.seller_id, count(*) FROM cur_items i
WHERE i.seller_id IS NOT NULL AND i.seller_id NOT IN (SELECT seller_id FROM cur_sellers) GROUP BY 2
UNION ALL
SELECT 'order_payments.order_id', p.order_id, count(*) FROM cur_payments p
WHERE p.order_id IS NOT NULL AND p.order_id NOT IN (SELECT order_id FROM cur_orders) GROUP BY 2
UNION ALL
SELECT 'order_reviews.order_id', r.order_id, count(*) FROM cur_reviews r
WHERE r.order_id IS NOT NULL AND r.order_id NOT IN (SELECT order_id FROM cur_orders) GROUP BY 2"""

CHECK_LIFECYCLE_ORDER_SQL = "WITH " + CURRENT_ROWS_SQL + """
SELECT order_id, purchased_at, approved_at FROM cur_orders WHERE approved_at < purchased_at"""

CHECK_DELIVERED_HAS_DATE_SQL = "WITH " + CURRENT_ROWS_SQL + """
SELECT order_id, purchased_at FROM cur_orders WHERE order_status = 'delivered' AND delivered_customer_at IS NULL"""

CHECK_REVIEW_AFTER_PURCHASE_SQL = "WITH " + CURRENT_ROWS_SQL + """
SELECT r.review_id, r.order_id, r.sent_at::DATE AS sent_date, o.purchased_at::DATE AS purchase_date
FROM cur_reviews r JOIN cur_orders o USING (order_id) WHERE r.sent_at::DATE < o.purchased_at::DATE"""

CHECK_REVENUE_EQUALS_ITEMS_SQL = "WITH " + ORDER_FACT_SQL + """,
item_sums AS (SELECT i.order_id, sum(i.price + i.freight_value) AS s FROM cur_items i JOIN cur_orders o USING (order_id) GROUP BY 1)
SELECT f.order_id, f.gross_revenue, coalesce(s.s, 0)::DECIMAL(22,2) AS item_sum
FROM fo f LEFT JOIN item_sums s USING (order_id) WHERE f.gross_revenue IS DISTINCT FROM coalesce(s.s, 0)"""
