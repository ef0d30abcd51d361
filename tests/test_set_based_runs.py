"""Many runs worked out in one pass: merges after loads, change sets of many windows, run numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from agora.operators.versions import apply_changes, change_set, change_sets
from agora.plans.schedule import RunSchedule

KEY = ["k"]


def test_change_sets_of_all_windows_equal_those_of_each(spark):
    day = lambda n: dt.datetime(2018, 1, n)
    log = spark.createDataFrame(
        [("a", day(1), 1), ("a", day(2), 2), ("a", day(5), 3), ("b", day(3), 4), ("c", day(9), 5), (None, day(2), 6), (None, day(6), 7)],
        "k string, updated_at timestamp_ntz, x int")
    bounds = [dt.datetime(2017, 1, 1), day(2), day(4), day(8)]
    sets = change_sets(log, KEY, bounds)
    for i, (a, b) in enumerate(zip(bounds, bounds[1:]), 1):
        one = {r.x for r in change_set(log, KEY, a, b).collect()}
        assert {r.x for r in sets.filter(F.col("change_no") == i).collect()} == one
    # The last set of a key counts, rows outside the windows don't, and keyless rows match nothing.
    old = spark.createDataFrame([("b", day(1), 8), ("d", day(1), 9)], log.schema)
    assert sorted(r.x for r in apply_changes(old, sets, KEY).collect()) == [3, 4, 6, 7, 9]


def test_run_numbers_are_whole_number_arithmetic(spark):
    schedule = RunSchedule.daily(dt.date(2016, 10, 2), dt.date(2018, 11, 10))
    t = [schedule.first, schedule.first + dt.timedelta(microseconds=1), schedule.last, schedule.last + dt.timedelta(microseconds=1)]
    rows = spark.createDataFrame([(x,) for x in t], "t timestamp_ntz").select(schedule.first_run_at_or_after(F.col("t")).alias("n"))
    assert [r.n for r in rows.collect()] == [1, 2, schedule.count, schedule.count + 1]
    assert "decimal" not in rows._jdf.queryExecution().toString().lower()
