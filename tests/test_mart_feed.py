"""The change feed of the seller mart leads to the mart built in full, after any run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from agora.plans import load, mart_feed
from agora.plans.schedule import RunSchedule
from agora.plans.warehouse import Warehouse
from agora.sources.changelog import SourceSet


def test_feed_equals_the_mart_built_in_full_after_each_run(spark, tiny_dir):
    logs = SourceSet(spark, tiny_dir).change_logs
    # Made-up faults: orders canceled on delivery, items without a price, and sellers known late.
    status = F.when(F.col("order_id").startswith("5") & (F.col("order_status") == "delivered"), "canceled").otherwise(F.col("order_status"))
    price = F.when(~F.col("order_id").startswith("3"), F.col("price"))
    late = F.when(F.col("seller_id") < "8", F.greatest("updated_at", F.lit(dt.datetime(2017, 9, 1)))).otherwise(F.col("updated_at"))
    logs |= {
        "order_headers": logs["order_headers"].withColumn("order_status", status),
        "order_items": logs["order_items"].withColumn("price", price),
        "sellers": logs["sellers"].withColumns({"updated_at": late, "committed_at": F.greatest("committed_at", late)}),
    }
    schedule = RunSchedule(dt.datetime(2016, 12, 1), dt.timedelta(days=20), 36)
    feed = mart_feed.seller_mart_feed(logs, schedule).checkpoint()
    assert {r.change for r in feed.select("change").distinct().collect()} == {"insert", "update", "delete"}
    assert feed.count() == feed.select("cutoff", *mart_feed.MART_KEY).distinct().count()
    for runs in (12, 36):
        raws = load.replay_raw(logs, RunSchedule(schedule.first, schedule.step, runs))
        full = Warehouse(spark, raws, history_table=None).mart_seller_monthly.select(*mart_feed.MART_KEY, *mart_feed.MEASURES)
        fed = mart_feed.mart_from_feed(feed.filter(F.col("cutoff") <= F.lit(schedule.cutoff(runs))))
        assert sorted(map(str, fed.collect())) == sorted(map(str, full.collect()))
