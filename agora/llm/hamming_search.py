"""Nearest vectors by binary codes: multi-index hashing, then exact scores.

Learned rotations turn a vector into a code whose bits tell on which side of as many planes it
lies, so vectors at a small angle differ in few bits. Every code is cut into parts, and a block
of codes has one inverted list for each value of each part. Codes that differ from a query's in
at most r bits differ in at most r / parts bits in some part; so lists that near hold every code
within r. The radius grows until enough codes lie in it, and all of those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.scratch import stored
from agora.llm.vectors import blocks, matrix, norm
from agora.session import configure, work_dir

#: Bits of a code and of each of its parts.
BITS, PART_BITS = 256, 16
#: Vectors the rotations are learned from. Only the planes depend on this sample; every vector is indexed.
FIT_ROWS, FIT_ROUNDS = 8192, 20
#: Queries of one pass, vectors in a block of the index, and the ratio of lengths in it.
QUERIES_AT_ONCE, BLOCK_ROWS, LENGTHS = 4096, 1 << 16, 1.25
RESULT = "query_id long, rank int, vec_id long, score double"


class Planes:
    """Planes learned from sample vectors by turning their principal axes towards the corners of a cube."""

    def __init__(self, sample: np.ndarray):
        sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.centre = sample.mean(0)
        centred = sample - self.centre
        axes = np.linalg.svd(centred.T @ centred)[0][:, :BITS]
        points, turns = centred @ axes, []
        for seed in range(-(-BITS // axes.shape[1])):
            turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
            for _ in range(FIT_ROUNDS):
                u, _, v = np.linalg.svd(np.where(points @ turn > 0, 1.0, -1.0).T @ points)
                turn = (u @ v).T
            turns.append(axes @ turn)
        self.normals = np.hstack(turns)[:, :BITS]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """A row of 16-bit parts for each vector; its length has no influence."""
        directions = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.packbits((directions - self.centre) @ self.normals > 0, axis=1).view(np.uint16)


class CodeIndex:
    """Inverted lists of a block of codes, one for each value of each part."""

    def __init__(self, codes: np.ndarray):
        self.wide, self.lists = np.ascontiguousarray(codes).view(np.uint64), []
        for part in codes.T:
            order = np.argsort(part, kind="stable")
            values, starts = np.unique(part[order], return_index=True)
            self.lists.append((values, starts, np.diff(starts, append=len(part)), order))

    def nearest(self, code: np.ndarray, least: int, flips: int = 0) -> tuple[np.ndarray, int]:
        """Rows of all codes within the smallest radius that holds ``least`` of them, or all rows if there are fewer.

        ``flips`` says in how many bits of a part lists may differ at first; a good number for a like query is returned, too.
        """
        if len(self.wide) <= least:
            return np.arange(len(self.wide)), flips
        gaps = [np.bitwise_count(values ^ own) for (values, *_), own in zip(self.lists, code)]
        while True:
            met = np.zeros(len(self.wide), bool)
            for (_, starts, sizes, order), gap in zip(self.lists, gaps):
                near = gap <= flips
                ends = np.cumsum(sizes[near])
                met[order[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[near] - ends + sizes[near], sizes[near])]] = True
            rows = np.flatnonzero(met)
            distances = np.bitwise_count(self.wide[rows] ^ code.view(np.uint64)).sum(1, dtype=np.int64)
            complete = distances[distances < len(code) * (flips + 1)]  # no other code is that near
            if len(complete) >= least:
                fewer = flips and (complete < len(code) * flips).sum() >= least
                return rows[distances <= np.partition(complete, least - 1)[least - 1]], flips - int(fewer)
            flips += 1


def _search(ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, k: int, shortlist: int):
    """The ``k`` best rows that a task's part of the index holds for each query."""
    lengths = np.linalg.norm(vectors, axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
        for batch in blocks(batches, BLOCK_ROWS):
            own_ids, own, own_codes = batch["id"].to_numpy(), matrix(batch), np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint16)
            by_length = np.argsort(-(size := np.linalg.norm(own, axis=1)), kind="stable")
            own_codes, start = own_codes.reshape(len(own), -1), 0
            while start < len(own):  # longer vectors score higher at the same angle, so like lengths are searched together
                longest = size[by_length[start]]
                end = int(np.searchsorted(-size[by_length], -longest / LENGTHS, side="right"))
                rows, start = by_length[start:end], end
                index, flips = CodeIndex(own_codes[rows]), 0
                for i in range(len(ids)):
                    scores, found = best[i]
                    if len(scores) == k and scores[-1] > longest * lengths[i] * (1 + 1e-9):
                        continue  # no row of this length can do better
                    near, flips = index.nearest(codes[i], shortlist, flips)
                    near = rows[near]
                    near = near[own_ids[near] != ids[i]]
                    scores = np.append(scores, np.einsum("ij,j->i", own[near], vectors[i]))
                    found = np.append(found, own_ids[near])
                    order = np.lexsort([found, -scores])[:k]
                    best[i] = scores[order], found[order]
        counts = [len(scores) for scores, _ in best]
        scores, found = (np.concatenate(x) for x in zip(*best))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, counts)), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])

    return run


def nearest(spark: SparkSession, queries: DataFrame, candidates: DataFrame, k: int = 20, shortlist: int = 512) -> DataFrame:
    """About the ``k`` candidates with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables have (id, vector), as ``usable_vectors`` gives them. Each part of the index looks
    at no fewer than ``shortlist`` codes, which sets the recall. Scores are exact; ties go to
    smaller ids. A query's own id is no candidate, nor are null ids and vectors of zeros. If
    there are at most ``k`` candidates, all are returned. Of queries with the same id one
    counts; candidates with the same id all do.
    """
    candidates, queries = (t.where(F.col("id").isNotNull() & (norm("vector") > 0)).select("id", "vector") for t in (candidates, queries))
    sample = candidates.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).collect()
    if not sample:
        return spark.createDataFrame([], RESULT)
    planes = Planes(np.array([row.vector for row in sample]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = pa.array([code.tobytes() for code in planes.codes(matrix(batch))], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, codes], ["id", "vector", "code"])

    index = stored(spark, candidates.mapInArrow(encode, "id long, vector array<double>, code binary"), "code-index")
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector")).where(F.size("vector") == len(planes.centre))
    path, last = work_dir(configure(spark), "nearest"), None
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    while True:
        some = (queries if last is None else queries.where(F.col("id") > last)).orderBy("id").limit(QUERIES_AT_ONCE).collect()
        if some:
            ids, vectors = np.array([q.id for q in some], np.int64), np.array([q.vector for q in some])
            found = index.mapInArrow(_search(ids, vectors, planes.codes(vectors), k, shortlist), "query_id long, vec_id long, score double")
            found = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            found.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
            last = some[-1].id
        if len(some) < QUERIES_AT_ONCE:
            return spark.read.schema(RESULT).parquet(path) if last is not None else spark.createDataFrame([], RESULT)
