"""Skew-safe sequence numbers equal a plain ``row_number`` window."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from agora.operators.sequence import sequence_number


def test_sequence_number_matches_row_number_with_hot_key_and_nulls(spark):
    rng = random.Random(3)
    rows = []
    base = dt.datetime(2017, 1, 1)
    for i in range(3000):
        person = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"p{rng.randrange(200)}")
        t = None if i % 89 == 0 else base + dt.timedelta(minutes=rng.randrange(60 * 24 * 400))
        rows.append((f"o{i:05d}", person, t))
    # Same purchase time on several orders of one person: order id breaks the tie.
    rows += [("x1", "tie", base), ("x0", "tie", base), ("x2", "tie", base)]
    df = spark.createDataFrame(rows, "order_id string, person string, t timestamp_ntz")
    order = [F.col("t").asc_nulls_last(), F.col("order_id")]
    got = sequence_number(df, ["person"], order, F.to_date("t"), out="n").select("order_id", "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("person").orderBy(*order))).select("order_id", "n")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.count() == df.count()
