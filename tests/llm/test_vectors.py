"""Vector operators against brute force and numpy's own decompositions, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.llm import hamming_search, queries, whitening
from agora.llm.bidiagonal import singular_vectors
from agora.llm.vectors import usable_vectors

DRAW = np.random.default_rng(3)
SCHEMA = "vec_id long, embedding array<float>, vector string, code int, whitened int, rank int"


def odd_table(spark, vectors):
    odd = [None, [], [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [*enumerate([*vectors.tolist(), *odd]), (None, vectors[0].tolist())]
    return spark.createDataFrame([(i, v, "x", 1, 2, 3) for i, v in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    """Vectors of different lengths around a few centres, with copies and one of zeros."""
    found = DRAW.normal(size=(1500, 16)) + 2 * DRAW.normal(size=(9, 16))[DRAW.integers(9, size=1500)]
    found *= DRAW.uniform(0.5, 4, size=(1500, 1))
    found[700:760] = found[5]
    found[10] = 0
    return found.astype(np.float32)


def test_usable_vectors_leave_out_what_cannot_be_measured(spark, vectors):
    found = usable_vectors(odd_table(spark, vectors), "vec_id", "embedding").collect()
    assert sorted(x.id for x in found if x.id is not None) == list(range(1500))
    assert sum(x.id is None for x in found) == 1


def test_nearest_finds_nine_in_ten_with_exact_scores(spark, vectors):
    table = usable_vectors(odd_table(spark, vectors), "vec_id", "embedding")
    found = hamming_search.nearest(spark, table.where(F.col("id") % 20 == 0), table, 20, shortlist=100).collect()
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, []
    rows = {}
    for x in sorted(found, key=lambda x: (x.query_id, x.rank)):
        rows.setdefault(x.query_id, []).append(x)
    assert set(rows) == {i for i in range(0, 1500, 20)}
    for query, own in rows.items():
        assert [x.rank for x in own] == list(range(1, 21))
        assert [(-x.score, x.vec_id) for x in own] == sorted((-x.score, x.vec_id) for x in own)
        assert all(abs(x.score - exact[query, x.vec_id]) < 1e-9 and x.vec_id not in (query, 10) for x in own)
        others = [i for i in range(1500) if i not in (query, 10)]
        hits.append(len({x.vec_id for x in own} & set(sorted(others, key=lambda i: (-exact[query, i], i))[:20])))
    assert np.mean(hits) >= 18


def test_code_lists_give_every_code_within_the_radius():
    codes = DRAW.integers(1 << 16, size=(400, 4)).astype(np.uint16)
    codes[50:90] = codes[3]
    index = hamming_search.CodeIndex(codes)
    for row in (3, 100, 200):
        distances = np.bitwise_count(codes ^ codes[row]).sum(1)
        for least in (1, 30, 41, 399):
            found, _ = index.nearest(codes[row], least)
            radius = np.sort(distances)[least - 1]
            assert sorted(found) == np.flatnonzero(distances <= radius).tolist()


def test_few_or_no_vectors(spark, vectors):
    table = usable_vectors(odd_table(spark, vectors[:4]), "vec_id", "embedding").where("id is not null")
    assert {(x.query_id, x.vec_id) for x in hamming_search.nearest(spark, table, table).collect()} == {(a, b) for a in range(4) for b in range(4) if a != b}
    none = table.where("id < 0")
    assert hamming_search.nearest(spark, table, none).count() == hamming_search.nearest(spark, none, table).count() == 0
    assert whitening.fit(none).rows == 0 and whitening.fit(none).transform(none).count() == 0


@pytest.mark.parametrize("name,a", {
    "random": DRAW.normal(size=(30, 30)),
    "one by one": np.array([[-3.0]]),
    "equal values": np.linalg.qr(DRAW.normal(size=(12, 12)))[0] @ np.diag([3.0] * 5 + [1.0] * 7) @ np.linalg.qr(DRAW.normal(size=(12, 12)))[0],
    "few directions": DRAW.normal(size=(12, 4)) @ DRAW.normal(size=(4, 12)),
    "very different scales": np.diag(10.0 ** -np.arange(10)) @ (np.eye(10) + np.diag(np.ones(9), 1)),
    "diagonal": np.diag([5.0, 5, 5, 1, 1, 0, 0]),
}.items())
def test_singular_vectors(name, a):
    squares, v = singular_vectors(a, len(a))
    expected = np.linalg.svd(a, compute_uv=False)[: len(squares)]
    assert np.allclose(np.sqrt(squares), expected, rtol=1e-10)
    assert np.linalg.matrix_rank(a) == len(squares)
    assert np.abs(v.T @ v - np.eye(len(squares))).max() < 1e-11
    assert np.abs(a.T @ (a @ v) - v * squares).max() < 1e-13 * squares[0]


def test_whitening_with_a_large_offset(spark, vectors):
    shifted = usable_vectors(odd_table(spark, vectors), "vec_id", "embedding").select("id", F.transform("vector", lambda x: F.floor(x * 1024) + 1e8).alias("vector"))
    found = whitening.fit(shifted, 5)
    x = np.floor(np.vstack([vectors, vectors[:1]]).astype(float) * 1024) + 1e8
    assert found.rows == 1501 and (found.sums == x.sum(0)).all()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(found.variances, values[::-1][:5], rtol=1e-9) and np.isclose(found.total_variance, values.sum(), rtol=1e-9)
    assert np.allclose(np.abs((found.directions * axes[:, ::-1][:, :5]).sum(0)), 1, atol=1e-9)
    assert whitening.identity_error(shifted, found) < 1e-9
    rows = {r.id: r.whitened for r in found.transform(shifted.withColumn("whitened", F.lit("old"))).collect()}
    assert np.allclose([rows[i] for i in range(1500)], ((x - x.mean(0)) @ found.directions / np.sqrt(found.variances))[:1500], atol=1e-9)


def test_equal_vectors_have_no_components(spark):
    same = spark.createDataFrame([(i, [0.1, 3e5]) for i in range(7)], "id long, vector array<double>")
    found = whitening.fit(same)
    assert len(found.variances) == 0 and all(r.whitened == [] for r in found.transform(same).collect())


def test_whitened_components_of_the_sample(spark, tiny_dir):
    rows = queries.whitened_vectors(spark, tiny_dir).collect()
    source = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tiny_dir}/embeddings.parquet").collect()}
    x = {i: [int(np.floor(1024 * float(c))) + 100000 for c in v] for i, v in source.items()}
    sums = [sum(c) for c in zip(*x.values())]
    assert len(rows) == 8 * len(x) and {r.component for r in rows} == set(range(1, 9)) and {r.n for r in rows} == {len(x)}
    assert all(r.deviation == sum((len(x) * c - s) ** 2 for c, s in zip(x[r.vec_id], sums)) for r in rows)
    assert len({r.identity_error for r in rows}) == 1 and rows[0].identity_error < 1e-9
    total = np.cov(np.array(list(x.values()), float).T, bias=True)
    explained = np.linalg.eigvalsh(total)[::-1][:8] / np.trace(total)
    assert all(np.isclose(r.explained, explained[r.component - 1]) for r in rows)


def test_nearest_vectors_of_the_sample(spark, tiny_dir):
    rows = queries.vectors_by_code(spark, tiny_dir).collect()
    source = spark.read.parquet(f"{tiny_dir}/embeddings.parquet").collect()
    assert len(rows) == 20 * sum(r.vec_id % 20 == 0 for r in source)
    vector = {r.vec_id: np.array(r.embedding) for r in source}
    assert all(abs(r.score - vector[r.query_id] @ vector[r.vec_id]) < 1e-12 for r in rows)
