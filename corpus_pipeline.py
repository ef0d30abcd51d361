"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes it to shared
storage and gives what it reads back to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.line_dedup import drop_repeated_lines
from agora.llm.packing import pack_documents
from agora.llm.scratch import free_name, stored
from agora.llm.shingle_join import similar_documents
from agora.llm.toxicity import THRESHOLD, fit, score_documents
from agora.session import configure

#: Mark of the column between two stages that says whether a document holds the only copy left of a repeated line.
LAST_COPY = {"comment": "holds the only copy left of a repeated line"}


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold; rows with a null doc_id are judged by their own text, too."""
    network, score = fit(docs, configure(spark).read.parquet(f"{sf_dir}/labels.parquet")), free_name(docs, "score")
    return score_documents(docs, network, keep=docs.columns, name=score).where(F.col(score) < THRESHOLD).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that a later document repeats; those left without text go.

    Documents that hold the only copy left of such a line are marked in a last column, so that
    the next stage keeps them.
    """
    lines, dropped, mark = "n_lines", "n_dropped", free_name(docs, "has_last_copy")
    own = {c: free_name(docs, f"own_{c}") for c in docs.columns if c.lower() in (lines, dropped)}  # the library replaces these
    kept = drop_repeated_lines(spark, docs.withColumnsRenamed(own), last_copy=mark)
    kept = kept.where((F.col(dropped) == 0) | (F.length(F.btrim("text")) > 0))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col(dropped) == 0, F.col("n_chars")).otherwise(F.char_length("text").cast("long")))
    return kept.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns], F.col(mark).alias(mark, metadata=LAST_COPY))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones; rows without an id stay.

    Documents marked to hold the only copy left of a repeated line all stay, so that no line is
    lost. A group without such documents keeps the one with the largest doc_id.
    """
    marks = [f.name for f in docs.schema if f.metadata == LAST_COPY]
    holds = F.max(F.col(marks[0])) if marks else F.max(F.lit(False))
    holders = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(holds.alias("holds")).where("holds")
    groups = similar_documents(spark, docs).select("doc_id", "component_id")
    groups = stored(spark, groups.join(holders, "doc_id", "left"), "near-duplicates")
    kept = groups.groupBy("component_id").agg(F.coalesce(F.max(F.when(F.col("holds"), F.col("doc_id"))), F.max("doc_id")).alias("doc_id"))
    others = groups.where(F.col("holds").isNull()).join(kept, "doc_id", "left_anti").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*[c for c in docs.columns if c not in marks])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 tokens, as pieces of documents with their ids."""
    return pack_documents(spark, docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = configure(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
