"""Rows deleted at the source, which watermark loads cannot see: marked in raw, left out of models.

A sync compares the keys that the source holds with those in raw. A key that only raw has gets
a mark with the time of the source state; its row stays. A key that the source holds again
loses its mark. Only changed marks are written, for all tables in one commit.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.plans.incremental import FactStore
from agora.plans.load import RawStore
from agora.schemas import CHANGE_LOGS

MARK = "_deleted_at"


class DeletionMarks:
    """Deletion marks of the raw tables of one store, kept beside them."""

    def __init__(self, store: RawStore):
        self.store = store
        self._marks = FactStore(store.spark, f"{store.root}/_deletions", {n: spec.key for n, spec in CHANGE_LOGS.items()})

    def raw(self, name: str) -> DataFrame:
        """The raw table with ``_deleted_at``, NULL for live rows.

        A row that the source wrote again after its deletion is live as soon as it is loaded.
        """
        rows, marks = self.store.raw(name), self._marks.current(name)
        if marks is None:
            return rows.withColumn(MARK, F.lit(None).cast("timestamp_ntz"))
        holds = F.when(F.col(MARK) >= F.col("_src_updated_at"), F.col(MARK))
        return rows.join(marks.filter(F.col(MARK).isNotNull()), list(CHANGE_LOGS[name].key), "left").withColumn(MARK, holds)

    def live(self, name: str) -> DataFrame:
        """The raw table without marked rows, as models read it."""
        return self.raw(name).filter(F.col(MARK).isNull()).drop(MARK)

    def sync(self, source: dict[str, DataFrame], at: datetime) -> None:
        """Take over deletions and returned keys from ``source``, the source's rows as of ``at``.

        ``at`` must not lie before the store's watermark: rows loaded later would look deleted.
        """
        watermark = self.store.watermark()
        if watermark is not None and at < watermark:
            raise ValueError(f"the source state of {at} is older than the watermark {watermark}")
        changed = {}
        for name, rows in source.items():
            key = list(CHANGE_LOGS[name].key)
            held = rows.select(*key).distinct().withColumn("_held", F.lit(True))
            both = self.raw(name).select(*key, MARK).join(held, key, "left")
            differs = F.col("_held").isNull() == F.col(MARK).isNull()
            mark = F.when(F.col("_held").isNull(), F.lit(at))
            changed[name] = both.filter(differs).select(*key, mark.cast("timestamp_ntz").alias(MARK))
        self._marks.apply(changed, at)

    def counts(self) -> DataFrame:
        """Rows, marked rows and live rows per raw table."""
        out = None
        for name in CHANGE_LOGS:
            row = self.raw(name).agg(F.count(F.lit(1)).alias("raw_rows"), F.count(MARK).alias("deleted_rows"))
            row = row.select(F.lit(name).alias("table_name"), "raw_rows", "deleted_rows", (F.col("raw_rows") - F.col("deleted_rows")).alias("live_rows"))
            out = row if out is None else out.unionByName(row)
        return out
