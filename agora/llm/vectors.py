"""Tables of vectors: which rows can be used, and Arrow batches as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) in double precision, of all rows whose vector can be measured against the others.

    Left out are vectors that are null, empty or hold null or non-finite components, and those
    of another length than most (the shorter one if two lengths are equally frequent). Null and
    repeated ids stay; other columns are dropped.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    found = table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    found = found.where(F.coalesce(F.forall("vector", finite), F.lit(False)) & (F.size("vector") > 0))
    usual = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("vector") == (usual.length if usual else 0))


def norm(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def matrix(batch: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    """One row for each vector of a batch with rows."""
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows``, the last one shorter; none is empty."""
    waiting, held = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, rows - held)
            waiting.append(part)
            held += part.num_rows
            batch = batch.slice(part.num_rows)
            if held == rows:
                yield pa.concat_batches(waiting)
                waiting, held = [], 0
    if waiting:
        yield pa.concat_batches(waiting)
