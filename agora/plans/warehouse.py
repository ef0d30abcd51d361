"""The star schema over one set of inputs, built lazily and memoized per model.

``Warehouse`` wires the staging views, the snapshot history, the four dimensions, the four
facts and the two marts. Its inputs are the current state of each source table (or the
raw tables that a load produced) plus the customer change log that the snapshot replays.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from agora.plans import dimensions, facts, history, marts, staging
from agora.plans.schedule import RunSchedule
from agora.session import checkpoint_root
from agora.sources.changelog import SourceSet

#: The daily snapshot and load schedule of the marketplace: every midnight of the span.
DAILY_RUNS = RunSchedule.daily(date(2016, 10, 2), date(2018, 11, 10))
#: Calendar span of the date dimension.
CALENDAR = (date(2016, 1, 1), date(2019, 12, 31))

MODEL_NAMES = (
    "dim_date", "dim_customer", "dim_product", "dim_seller", "fct_orders", "fct_order_items", "fct_payments",
    "fct_reviews", "mart_seller_monthly", "mart_customer_cohorts",
)


class Warehouse:
    """Lazily built models over ``current`` tables and a snapshot ``history``.

    ``current`` maps table names to one-row-per-key DataFrames (source current state or
    raw tables). ``history`` is the SCD2 snapshot table; when omitted it is replayed from
    the customer change log over ``schedule``.
    """

    def __init__(
        self,
        spark: SparkSession,
        current: dict[str, DataFrame],
        customers_log: DataFrame | None = None,
        history_table: DataFrame | None = None,
        schedule: RunSchedule = DAILY_RUNS,
        calendar: tuple[date, date] = CALENDAR,
        persist: bool | tuple[str, ...] = False,
    ):
        self.spark = spark
        self.current = current
        self.customers_log = customers_log
        self._history = history_table
        self.schedule = schedule
        self.calendar = calendar
        self.persist = persist
        self._persisted: list[DataFrame] = []

    def use(self, name: str, df: DataFrame) -> None:
        """Serve model ``name`` from ``df`` (for example a table already written)."""
        self.__dict__[name] = df

    def _keeps(self, name: str) -> bool:
        return name in self.persist if isinstance(self.persist, tuple) else self.persist

    def _keep(self, df: DataFrame, name: str = "") -> DataFrame:
        """Materialize a model that several later models and checks read (when enabled).

        The model is checkpointed to the session's checkpoint folder: it is computed once,
        survives the loss of an executor, and later plans start from a shallow scan
        instead of re-analyzing the model's whole lineage.
        """
        if not self._keeps(name):
            return df
        checkpoint_root(self.spark)
        kept = df.checkpoint(eager=True)
        self._persisted.append(kept)
        return kept

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    @classmethod
    def from_sources(cls, sources: SourceSet, **kw) -> "Warehouse":
        names = ("order_headers", "order_items", "order_payments", "order_reviews", "customers", "sellers",
                 "products", "category_translation")
        current = {n: sources.current(n) for n in names}
        return cls(sources.spark, current, customers_log=sources.log("customers"), **kw)

    # staging
    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._keep(staging.stg_orders(self.current["order_headers"]), "stg_orders")

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self._keep(staging.stg_order_items(self.current["order_items"]), "stg_order_items")

    @cached_property
    def stg_payments(self) -> DataFrame:
        return self._keep(staging.stg_payments(self.current["order_payments"]), "stg_payments")

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.current["products"], self.current["category_translation"])

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return self._keep(staging.stg_reviews(self.current["order_reviews"]), "stg_reviews")

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.current["sellers"])

    # history and dimensions
    @cached_property
    def history(self) -> DataFrame:
        if self._history is not None:
            return self._history
        if self.customers_log is None:
            raise ValueError("a snapshot history or the customer change log is required")
        return history.replay_snapshots(self.customers_log, self.schedule)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._keep(history.dim_customer(self.history), "dim_customer")

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, *self.calendar)

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._keep(dimensions.dim_product(self.stg_products), "dim_product")

    @cached_property
    def dim_seller(self) -> DataFrame:
        return self._keep(dimensions.dim_seller(self.stg_sellers), "dim_seller")

    # facts
    @cached_property
    def fct_orders(self) -> DataFrame:
        return self._keep(facts.fct_orders(self.stg_orders, self.stg_order_items, self.stg_payments, self.dim_customer), "fct_orders")

    def orders(self, *layers: str) -> DataFrame:
        """The order fact with only the named layers: ``items``, ``payments``, ``sequence``, ``address``.

        Reports over a few columns of the fact use this, so that they read and shuffle no
        table they don't need. ``address`` brings ``customer_state``, too.
        """
        return facts.order_layers(
            self.stg_orders,
            self.stg_order_items if "items" in layers else None,
            self.stg_payments if "payments" in layers else None,
            self.dim_customer if "address" in layers else None,
            sequence="sequence" in layers,
        )

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return self._keep(facts.fct_order_items(self.stg_order_items, self.stg_orders), "fct_order_items")

    @cached_property
    def fct_payments(self) -> DataFrame:
        return self._keep(facts.fct_payments(self.stg_payments, self.stg_orders), "fct_payments")

    @cached_property
    def fct_reviews(self) -> DataFrame:
        return self._keep(facts.fct_reviews(self.stg_reviews), "fct_reviews")

    # marts
    @property
    def _order_base(self) -> DataFrame:
        """The stored or materialized order fact where there is one, else just what marts read of it."""
        return self.fct_orders if self._keeps("fct_orders") or "fct_orders" in self.__dict__ else self.orders()

    @cached_property
    def mart_seller_monthly(self) -> DataFrame:
        return self._keep(marts.mart_seller_monthly(self._order_base, self.fct_order_items, self.fct_reviews, self.dim_seller), "mart_seller_monthly")

    @cached_property
    def mart_customer_cohorts(self) -> DataFrame:
        return self._keep(marts.mart_customer_cohorts(self._order_base), "mart_customer_cohorts")

    def model(self, name: str) -> DataFrame:
        if name not in MODEL_NAMES:
            raise KeyError(name)
        return getattr(self, name)

    def models(self) -> dict[str, DataFrame]:
        return {name: self.model(name) for name in MODEL_NAMES}
