"""Skew-safe numbering of rows within groups.

``row_number()`` over a group puts the whole group in one task. When one group can hold
a large share of all rows (a reseller account with a tenth of all orders), that task
becomes the bottleneck. ``sequence_number`` splits each group by a coarse, order-preserving
bucket (for example the purchase day), numbers rows inside each (group, bucket), and adds
the count of the group's rows in earlier buckets. The per-(group, bucket) counts are a
small aggregated table; only it is windowed per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    joined = left.join(right, cond, how)
    return joined.drop(*[right[c] for c in cols])


def sequence_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    out: str = "seq",
    first_bucket: str | None = None,
) -> DataFrame:
    """Add ``out``: 1-based position of each row within ``group`` by ``order``.

    ``bucket`` must be non-decreasing in ``order`` (rows of an earlier bucket always sort
    first); NULL buckets sort last. NULL group values form one group. If ``first_bucket``
    is given, the group's smallest non-NULL bucket is added under that name.
    """
    b = "_seq_bucket"
    data = df.withColumn(b, bucket).withColumn("_seq_null", F.col(b).isNull())
    bucket_order = [F.col("_seq_null").asc(), F.col(b).asc()]
    local = data.withColumn(
        "_seq_local", F.row_number().over(Window.partitionBy(*group, "_seq_null", b).orderBy(*order))
    )
    counts = data.groupBy(*group, "_seq_null", b).agg(F.count(F.lit(1)).alias("_seq_n"))
    per_group = Window.partitionBy(*group).orderBy(*bucket_order)
    offsets = counts.withColumn(
        "_seq_before",
        F.coalesce(F.sum("_seq_n").over(per_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if first_bucket:
        offsets = offsets.withColumn(first_bucket, F.min(b).over(Window.partitionBy(*group)))
    offsets = offsets.drop("_seq_n")
    joined = _null_safe_join(local, offsets, [*group, "_seq_null", b])
    return joined.withColumn(out, (F.col("_seq_before") + F.col("_seq_local")).cast("long")).drop(
        "_seq_before", "_seq_local", b, "_seq_null"
    )
