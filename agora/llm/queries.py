"""One job per corpus operator: each takes the session and the folder with the source tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import (
    byte_bpe, fingerprints, hamming_search, line_dedup, packing, sharding, shingle_join, token_alignment, token_counts, token_store, top_k, toxicity, whitening
)
from agora.llm.vectors import usable_vectors
from agora.session import configure, work_dir

#: Shards that a training run reads in parallel.
SHARDS = [f"shard-{i:03d}" for i in range(256)]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{source_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, by inner product of quantized components."""
    vectors = top_k.quantized(_table(spark, source_dir, "embeddings"), "vec_id", "embedding")
    return top_k.top_k(spark, vectors.where(F.col("id") % 20 == 0), vectors, 20)


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token ids to ORC files and read back where each lies, with a checksum of its ids."""
    path = work_dir(configure(spark), "token-store")
    token_store.write_token_store(_table(spark, source_dir, "documents"), path, end_id=2)
    return token_store.with_checksums(token_store.read_token_store(spark, path))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and list the pieces with a checksum of their ids."""
    pieces = packing.pack_documents(spark, _table(spark, source_dir, "documents"), length=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version after committing all documents."""
    totals = token_counts.TokenTotals(spark, work_dir(configure(spark), "token-totals"))
    totals.commit("initial load", _table(spark, source_dir, "documents"))
    return totals.totals()


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return shingle_join.similar_documents(spark, _table(spark, source_dir, "documents"), width=4, similarity=0.85)


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per document, how many of them recur in other documents and go, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(spark, _table(spark, source_dir, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def text_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, and their likeness to an edited text and to the next document."""
    return fingerprints.compare_with_next(spark, _table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents by a network trained on labelled ones outside the held-out quarter."""
    docs = _table(spark, source_dir, "documents")
    scores = toxicity.score_documents(docs, toxicity.fit(docs, _table(spark, source_dir, "labels")))
    return scores.select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def shard_placement(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place(spark, _table(spark, source_dir, "documents").select("doc_id"), F.col("doc_id"), SHARDS)


def byte_level_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents with a many-language vocabulary, decode the ids, and digest both."""
    ranks = byte_bpe.read_ranks()
    return byte_bpe.digests(byte_bpe.encode_documents(spark, _table(spark, source_dir, "documents"), ranks), ranks)


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where two tokenizers cut every document alike, how common its overlapping tokens are, and a digest of the groups."""
    digest = lambda groups: hashlib.sha256(groups.encode()).hexdigest()
    aligned = token_alignment.align_documents(spark, _table(spark, source_dir, "documents"), write=digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def vectors_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one by binary codes, with exact inner products."""
    vectors = usable_vectors(_table(spark, source_dir, "embeddings"), "vec_id", "embedding")
    return hamming_search.nearest(spark, vectors.where(F.col("id") % 20 == 0), vectors, 20)


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight whitened components of every vector in steps of 1/1024, with its exact deviation from the mean."""
    vectors = usable_vectors(_table(spark, source_dir, "embeddings"), "vec_id", "embedding")
    steps = vectors.select("id", F.transform("vector", lambda c: F.floor(c * 1024).cast("double") + 100000).alias("vector"))
    found = whitening.fit(steps, components=8)
    away = F.transform("vector", lambda x, i: x.cast("long") * found.rows - F.get(F.lit(found.sums.astype("int64").tolist()), i))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, x: total + x * x)
    explained = F.get(F.lit((found.variances / found.total_variance).tolist()), F.col("pos")) if found.rows and len(found.variances) else F.lit(0.0)
    return (
        found.transform(steps.select("id", "vector", deviation.alias("deviation")))
        .select("id", "deviation", F.posexplode("whitened").alias("pos", "value"))
        .select(
            F.col("id").alias("vec_id"), (F.col("pos") + 1).alias("component"), F.lit(found.rows).cast("long").alias("n"), "deviation",
            F.col("value").alias("whitened"), explained.alias("explained"), F.lit(whitening.identity_error(steps, found)).alias("identity_error"),
        )
    )
