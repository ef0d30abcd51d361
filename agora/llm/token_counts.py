"""Token counts of a changing corpus, kept as signed changes that add up to the totals.

Every commit writes what it adds and takes back: a new document counts once, a deleted one
takes its earlier count back, a revised one does both. Totals by source, language and
tokenizer version are sums over all commits, so nothing is ever counted anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.batches import slices
from agora.llm.tokens import VOCABULARY, TextEncoder, vocabulary_bytes

GROUP = ["source", "lang", "tokenizer"]
ENTRY = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"
CHANGE = "source string, lang string, tokenizer string, documents long, tokens long"
LOG = "batch string, attempt string"


def count_tokens(docs: DataFrame, vocabulary: bytes, tokenizer: str) -> DataFrame:
    """An entry for each row of ``docs`` (doc_id, text, source, lang); a null text has no tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.load(vocabulary)
        for batch in slices(batches, "text"):
            tokens = [len(encoder.encode(text)) // encoder.dtype.itemsize for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tokens, pa.int64())], ["doc_id", "source", "lang", "tokens"])

    columns = F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"), "text"
    counted = docs.select(*columns).mapInArrow(count, "doc_id long, source string, lang string, tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), F.lit(1).cast("long").alias("documents"), "tokens")


class TokenTotals:
    """Commits under one folder of shared storage, written by one job at a time.

    A commit becomes visible when its attempt is entered in the log, which is its last step.
    An attempt that failed before leaves nothing that counts.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer_dir: str | None = None):
        self.spark, self.folder, self.tokenizer_dir = spark, folder, tokenizer_dir
        for name, schema in (("log", LOG), ("entries/attempt=none", ENTRY), ("changes/attempt=none", CHANGE)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/{name}")

    def _committed(self, name: str, schema: str) -> DataFrame:
        log = self.spark.read.schema(LOG).parquet(f"{self.folder}/log")
        return self.spark.read.schema(f"{schema}, attempt string").parquet(f"{self.folder}/{name}").join(log, "attempt", "left_semi").drop("attempt")

    def commit(self, batch: str, changed: DataFrame, deleted: DataFrame | None = None, tokenizer: str = VOCABULARY) -> bool:
        """Count new and revised documents, and take back those of ``deleted`` (doc_id).

        Returns False, without counting, if the batch was committed before. Rows of one batch
        that share a doc_id all count, until a later batch revises or deletes that id. Rows
        without an id count for good. Null sources and languages are groups of their own.
        """
        if not self.spark.read.schema(LOG).parquet(f"{self.folder}/log").where(F.col("batch") == batch).isEmpty():
            return False
        touched = changed.select(F.col("doc_id").cast("long").alias("doc_id"))
        if deleted is not None:
            touched = touched.unionByName(deleted.select(F.col("doc_id").cast("long").alias("doc_id")))
        earlier = self._committed("entries", ENTRY).join(touched, "doc_id", "left_semi")
        sums = F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
        back = earlier.groupBy("doc_id", *GROUP).agg(*sums).where("documents <> 0")
        back = back.withColumns({"documents": -F.col("documents"), "tokens": -F.col("tokens")})
        attempt = uuid.uuid4().hex
        entries = f"{self.folder}/entries/attempt={attempt}"
        count_tokens(changed, vocabulary_bytes(self.tokenizer_dir, tokenizer), tokenizer).unionByName(back).write.parquet(entries)
        self.spark.read.schema(ENTRY).parquet(entries).groupBy(*GROUP).agg(*sums).write.parquet(f"{self.folder}/changes/attempt={attempt}")
        self.spark.createDataFrame([(batch, attempt)], LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version; groups that are gone are left out."""
        changes = self._committed("changes", CHANGE)
        return changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")
