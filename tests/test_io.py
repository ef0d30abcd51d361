"""CSV round trip, closed samples and source conforming."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from agora.sources import csv_io, sample
from agora.sources.changelog import SourceSet


def test_csv_round_trip_is_lossless(spark):
    # Made-up rows with awkward text: commas, quotes, line breaks, blanks, accents.
    rows = [
        ("a,b", 'say "hi"', True, Decimal("1.50"), dt.date(2017, 1, 2), dt.datetime(2017, 1, 2, 3, 4, 5, 600000)),
        ("line\nbreak", "  padded  ", False, Decimal("0.00"), None, dt.datetime(2017, 1, 2, 3, 4, 5)),
        (None, "ção", None, None, dt.date(2018, 12, 31), None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, f boolean, d decimal(12,2), day date, t timestamp_ntz")
    out = tempfile.mkdtemp(prefix="agora-csv-")
    written = csv_io.export_csv({"m": df}, out + "/x").collect()
    assert written[0].rows_written == 3
    report = csv_io.round_trip_report({"m": df}, out + "/x").first()
    assert (report.rows_read, report.mismatches) == (3, 0)
    text = "".join(open(p).read() for p in __import__("glob").glob(out + "/x/m/*.csv"))
    assert text.splitlines()[0] == "a,b,f,d,day,t" and ",t," in text and "2017-01-02 03:04:05.6" in text


def test_closed_sample_is_closed(spark, tiny_dir):
    src = SourceSet(spark, tiny_dir)
    logs = {**src.change_logs, "category_translation": src.log("category_translation")}
    got = sample.closed_sample(logs, n=20, seed=7)
    movers = (
        logs["customers"].groupBy("customer_unique_id").agg(F.countDistinct("zip_code_prefix").alias("z"))
        .filter("z > 1").select("customer_unique_id")
    )
    kept_people = got["customers"].select("customer_unique_id").distinct()
    assert movers.join(kept_people, "customer_unique_id", "left_anti").count() == 0
    assert kept_people.count() == movers.count() + 20
    orders = got["order_headers"].select("order_id").distinct()
    assert got["order_items"].join(orders, "order_id", "left_anti").count() == 0
    items = got["order_items"]
    assert items.select("product_id").distinct().join(got["products"], "product_id", "left_anti").filter(
        F.col("product_id").isNotNull()).count() <= items.join(logs["products"], "product_id", "left_anti").count()
