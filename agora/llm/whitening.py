"""Whitening of vectors: uncorrelated components of unit variance, the strongest first.

Every task reduces its centred rows to a small triangle by blockwise QR, and the triangles are
reduced in groups, level by level, to one. Its right singular vectors, found from its bidiagonal
form, are the principal directions. Variances never pass through a product of the data with
itself, so a large offset or very different scales cost no precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from agora.llm.bidiagonal import singular_vectors
from agora.llm.vectors import blocks, matrix

#: Rows that a task reduces at once, and triangles that are reduced together.
ROWS_AT_ONCE, TOGETHER = 4096, 64


class Whitening(NamedTuple):
    """What ``fit`` has learned: whitened = (vector - sums / rows) @ directions / sqrt(variances)."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def scaled(self) -> np.ndarray:
        return self.directions / np.sqrt(self.variances)

    def transform(self, vectors: DataFrame) -> DataFrame:
        """``vectors`` with the column ``whitened``, a list with a value for each component."""
        kept = vectors.select(*[c for c in vectors.columns if c != "whitened"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    found = (matrix(batch) - self.sums / self.rows) @ self.scaled
                    ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "whitened"])

        return kept.mapInArrow(run, StructType([*kept.schema, StructField("whitened", ArrayType(DoubleType()))]))


def _column_sums(vectors: DataFrame, of) -> tuple[int, np.ndarray]:
    """The number of rows, and the sums of ``of(matrix)``, a flat array for each block of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, 0.0
        for batch in blocks(batches, ROWS_AT_ONCE):
            rows, total = rows + batch.num_rows, total + of(matrix(batch))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total))), pa.array(np.append(float(rows), total))], ["at", "total"])

    found = vectors.select("vector").mapInArrow(run, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    return (int(found[0].total), np.array([x.total for x in found[1:]])) if found else (0, np.zeros(0))


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The triangle of a QR factorisation, square also for few rows."""
    width = rows.shape[1]
    return np.linalg.qr(np.vstack([rows, np.zeros((max(0, width - len(rows)), width))]), mode="r")


def _factor(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """The triangle R with R'R = X'X for all centred rows X."""
    width = len(centre)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in blocks(batches, max(ROWS_AT_ONCE, width)):
            rows = matrix(batch) - centre
            found = _triangle(rows if found is None else np.vstack([found, rows]))
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([found.tobytes()])], ["part", "triangle"])

    def reduce_triangles(parts: pa.Table) -> pa.Table:
        found = np.zeros((width, width))
        for x in sorted(parts["triangle"].to_pylist()):
            found = _triangle(np.vstack([found, np.frombuffer(x).reshape(width, width)]))
        return pa.table({"part": parts["part"][:1], "triangle": pa.array([found.tobytes()])})

    schema = "part long, triangle binary"
    triangles, left = vectors.select("vector").mapInArrow(reduce_rows, schema), vectors.rdd.getNumPartitions()
    while left > 1:
        left = -(-left // TOGETHER)
        triangles = triangles.withColumn("group", F.floor(F.col("part") / TOGETHER)).groupBy("group").applyInArrow(reduce_triangles, schema)
        triangles = triangles.withColumn("part", F.floor(F.col("part") / TOGETHER))
    return np.frombuffer(triangles.first().triangle).reshape(width, width)


def fit(vectors: DataFrame, components: int = 8) -> Whitening:
    """Learn the whitening of all ``vectors`` (vector), which ``usable_vectors`` gives.

    There are fewer components if the vectors vary in fewer directions; none without vectors
    or if all are equal. Sums of whole numbers are exact below 2**53.
    """
    rows, sums = _column_sums(vectors, lambda x: x.sum(0))
    if not rows:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    triangle = _factor(vectors, sums / rows)
    squares, directions = singular_vectors(triangle, components)
    # What rounding of the centre leaves of a direction without variance is no component.
    real = squares > rows * (np.finfo(float).eps * np.abs(sums / rows).max()) ** 2 * len(sums)
    return Whitening(rows, sums, directions[:, real], squares[real] / rows, float((triangle**2).sum() / rows))


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, in its worst entry."""
    centre, scaled = whitening.sums / max(1, whitening.rows), whitening.scaled
    k = scaled.shape[1]
    if not k:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        found = (x - centre) @ scaled
        return np.append(found.sum(0), found.T @ found)

    rows, found = _column_sums(vectors, moments)
    mean = found[:k] / rows
    return float(np.abs(found[k:].reshape(k, k) / rows - np.outer(mean, mean) - np.eye(k)).max())
