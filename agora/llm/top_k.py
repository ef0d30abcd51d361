"""Exact k best matches of many query vectors by distributed histogram selection.

Every candidate is scored against a bounded set of queries at a time. Global histograms of
the scores narrow down, round by round, the exact value of each query's k-th best score. A
last pass keeps what lies above it and as many ties as are missing, smallest ids first. No
task ever holds more than its own scores, whatever the number of candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.scratch import stored

#: Queries scored in one pass (their vectors are sent to the executors), histogram buckets of
#: each query, and candidates scored at once.
QUERIES_AT_ONCE, BUCKETS, ROWS_AT_ONCE = 4096, 256, 1024
RESULT = "query_id long, rank int, vec_id long, score long"


def quantized(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 64) -> DataFrame:
    """Vectors as whole numbers ``floor(scale * x)``; those that are null or hold null or non-finite components are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
        .where(F.col("vector").isNotNull() & F.col("id").isNotNull() & F.coalesce(F.forall("vector", finite), F.lit(False)))
        .select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    )


class _Scorer:
    """Scores of candidate batches against the queries of one pass."""

    def __init__(self, queries: list, exact_below: float):
        self.ids = np.array([q.id for q in queries], np.int64)
        kind = np.float32 if exact_below < 1 << 24 else np.float64
        self.groups = {}
        for n in {len(q.vector) for q in queries}:
            at = np.array([i for i, q in enumerate(queries) if len(q.vector) == n])
            self.groups[n] = at, np.array([queries[i].vector for i in at], kind).reshape(len(at), n)

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Positions of queries, ids of candidates in ascending order, and their scores; a query's own row scores -inf."""
        for batch in batches:
            ids, vectors = batch["id"].to_numpy(), batch["vector"]
            offsets = vectors.offsets.to_numpy()
            values, sizes = vectors.values.to_numpy(), np.diff(offsets)
            order = np.argsort(ids, kind="stable")
            for n, (at, matrix) in self.groups.items():
                rows = order[sizes[order] == n]
                for i in range(0, len(rows), ROWS_AT_ONCE):
                    some = rows[i : i + ROWS_AT_ONCE]
                    found = values[offsets[some][:, None] + np.arange(n)].astype(matrix.dtype) @ matrix.T
                    found[ids[some][:, None] == self.ids[at]] = -np.inf
                    yield at, ids[some], found


def _histograms(scorer: _Scorer, low: np.ndarray, high: np.ndarray, width: np.ndarray, missing: np.ndarray):
    """Counts of the scores from ``low`` to below ``high`` in buckets of ``width``.

    A task leaves out buckets below its own ``missing``-th best score, as the global one is no lower.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(low), BUCKETS), np.int64)
        for at, _, scores in scorer.scores(batches):
            bucket = np.floor((scores - low[at]) / width[at])
            valid = (bucket >= 0) & (scores < high[at])
            flat = (bucket + np.arange(len(at)) * BUCKETS)[valid].astype(np.int64)
            counts[at] += np.bincount(flat, minlength=len(at) * BUCKETS).reshape(len(at), BUCKETS)
        above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
        query, bucket = np.nonzero((counts > 0) & (above < missing[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, bucket, counts[query, bucket])], ["query", "bucket", "n"])

    return count


def _best(scorer: _Scorer, least: np.ndarray, ties: np.ndarray):
    """Candidates above each query's ``least`` score, and the first ``ties`` of those at it."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, ids, scores in scorer.scores(batches):
            tied = scores == least[at]
            tied &= tied.cumsum(0) <= ties[at]
            row, query = np.nonzero(((scores > least[at]) | tied) & (scores > -np.inf))
            columns = scorer.ids[at[query]], ids[row], scores[row, query].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])

    return keep


def top_k(spark: SparkSession, queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, ties to smaller ids.

    Both tables have ``id`` and ``vector`` of whole numbers, as ``quantized`` gives them. A
    query's own id is no candidate; neither are vectors of another length. If fewer than ``k``
    candidates exist, all are returned; without any, the query has no row. Of queries with the
    same id one counts. Scores are exact below 2**53.
    """
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    longest = candidates.agg(F.max(norm)).first()[0]
    found, last = None, -(1 << 63)
    while longest is not None:
        some = queries.where(F.col("id") >= last).orderBy("id").limit(QUERIES_AT_ONCE).collect()
        if not some:
            break
        part = stored(spark, _pass(spark, some, candidates, k, longest), "top-k")
        found = part if found is None else found.unionByName(part)
        last = some[-1].id + 1
        if len(some) < QUERIES_AT_ONCE:
            break
    return found if found is not None else spark.createDataFrame([], RESULT)


def _pass(spark: SparkSession, queries: list, candidates: DataFrame, k: int, longest: float) -> DataFrame:
    reach = np.array([math.ceil(longest * math.hypot(*q.vector)) + 1.0 for q in queries])
    scorer = _Scorer(queries, reach.max())
    low, width = -reach, np.maximum(1.0, np.ceil((2 * reach + 1) / BUCKETS))
    high, missing = reach + 1, np.full(len(queries), k)
    found = np.ones(len(queries), bool)
    by_score = Window.partitionBy("query").orderBy(F.desc("bucket"))
    while True:
        counts = candidates.mapInArrow(_histograms(scorer, low, high, width, missing), "query long, bucket long, n long")
        totals = counts.groupBy("query", "bucket").agg(F.sum("n").alias("n")).withColumn("upto", F.sum("n").over(by_score))
        needed = spark.createDataFrame(list(enumerate(missing.tolist())), "query long, missing long")
        cut = totals.join(F.broadcast(needed), "query").where((F.col("upto") >= F.col("missing")) & (F.col("upto") - F.col("n") < F.col("missing")))
        found[:] = False
        for row in cut.collect():  # one row for each query of this pass
            found[row.query] = True
            low[row.query] += row.bucket * width[row.query]
            missing[row.query] = row.missing - row.upto + row.n
        low[~found], missing[~found] = -np.inf, 0  # fewer candidates than k: all are taken
        if not found.any() or width[found].max() == 1:
            break
        high = low + width
        width = np.where(found, np.ceil(width / BUCKETS), 1.0)
    best = candidates.mapInArrow(_best(scorer, low, missing), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
