"""The set-based replay of scheduled loads equals running the runs one by one."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from agora.plans import load
from agora.plans.schedule import RunSchedule
from agora.schemas import CHANGE_LOGS
from agora.sources.changelog import SourceSet

TEN_MIN = dt.timedelta(minutes=10)


def brute_force(log: pd.DataFrame, key: list[str], cutoffs, lookback, epoch=dt.datetime(1970, 1, 1)):
    """Run every load run in turn, exactly as the loader's contract states it."""
    raw: dict[tuple, tuple] = {}
    per_run = []
    w = epoch
    for i, c in enumerate(cutoffs, start=1):
        sel = log[(log.committed_at <= c) & (log.updated_at > w - lookback) & (log.updated_at <= c)]
        newest = sel.sort_values("updated_at", ascending=False).drop_duplicates(key)
        applied = 0
        for row in newest.itertuples(index=False):
            k = tuple(getattr(row, x) for x in key)
            if k not in raw or row.updated_at > raw[k][0]:
                raw[k] = (row.updated_at, c)
                applied += 1
        per_run.append((i, len(newest), applied))
        w = c
    return raw, per_run


def _spark_result(spark, log_df, spec, schedule, lookback):
    applied, per_run = load.replay_table(log_df, spec, schedule, lookback)
    state = load.raw_state(applied, spec).select(*spec.key, "_src_updated_at", "_loaded_at").collect()
    got_raw = {tuple(r[k] for k in spec.key): (r["_src_updated_at"], r["_loaded_at"].replace(tzinfo=None)) for r in state}
    got_runs = sorted((r.run_no, r.extracted, r.applied) for r in per_run.collect())
    return got_raw, got_runs


@pytest.mark.parametrize("table", ["order_headers", "order_items", "customers"])
@pytest.mark.parametrize("lookback", [TEN_MIN, dt.timedelta(0), dt.timedelta(days=2)])
def test_replay_equals_sequential_runs(spark, tiny_dir, table, lookback):
    spec = CHANGE_LOGS[table]
    log_df = SourceSet(spark, tiny_dir).log(table)
    schedule = RunSchedule(dt.datetime(2016, 10, 2), dt.timedelta(days=7), 110)
    cutoffs = [schedule.cutoff(i) for i in range(1, schedule.count + 1)]
    want_raw, want_runs = brute_force(log_df.toPandas(), list(spec.key), cutoffs, lookback)
    got_raw, got_runs = _spark_result(spark, log_df, spec, schedule, lookback)
    assert got_raw == want_raw
    assert got_runs == want_runs


def test_late_commit_needs_the_lookback(spark):
    spec = CHANGE_LOGS["sellers"]
    c1 = dt.datetime(2017, 1, 2)
    # Made-up versions: s1 changes 5 minutes before a cutoff but commits an hour after it.
    rows = [
        ("s1", "01001", "a", "SP", c1 - dt.timedelta(days=3), c1 - dt.timedelta(days=3), c1 - dt.timedelta(days=3)),
        ("s1", "01001", "b", "SP", c1 - dt.timedelta(days=3), c1 - dt.timedelta(minutes=5), c1 + dt.timedelta(hours=1)),
        ("s1", "01001", "b", "SP", c1 - dt.timedelta(days=3), c1 - dt.timedelta(minutes=5), c1 + dt.timedelta(hours=1)),
    ]
    log_df = spark.createDataFrame(rows, spec.source_schema)
    schedule = RunSchedule.daily(dt.date(2017, 1, 1), dt.date(2017, 1, 5))
    lost = load.late_commit_versions(log_df, spec, schedule, TEN_MIN).collect()
    assert [(r.key_text, r.commit_lag_seconds) for r in lost] == [("s1", 3900)]
    for lookback, city in ((TEN_MIN, "b"), (dt.timedelta(0), "a")):
        applied, _ = load.replay_table(log_df, spec, schedule, lookback)
        assert load.raw_state(applied, spec).first().city == city


def test_store_is_retry_safe_and_batches_compose(spark, tiny_dir):
    logs = SourceSet(spark, tiny_dir).change_logs
    first = RunSchedule.daily(dt.date(2016, 10, 2), dt.date(2017, 12, 31))
    fail_at = dt.datetime(2018, 1, 1)
    rest = RunSchedule.daily(dt.date(2018, 1, 2), dt.date(2018, 11, 10))
    root = tempfile.mkdtemp(prefix="agora-store-")
    store = load.RawStore(spark, root)
    store.load(logs, first)
    before = {n: store.raw(n).count() for n in logs}, store.watermark(), store.run_log().count()
    with pytest.raises(load.LoadFailed):
        store.load(logs, RunSchedule.single(fail_at), fail_after="order_items")
    after = {n: store.raw(n).count() for n in logs}, store.watermark(), store.run_log().count()
    assert before == after
    store.load(logs, RunSchedule.single(fail_at))
    store.load(logs, rest)
    one_go = load.RawStore(spark, tempfile.mkdtemp(prefix="agora-store-"))
    one_go.load(logs, RunSchedule.daily(dt.date(2016, 10, 2), dt.date(2018, 11, 10)))
    for name in logs:
        a, b = store.raw(name).drop("_run_id"), one_go.raw(name).drop("_run_id")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    assert store.run_log().count() == one_go.run_log().count()
    with pytest.raises(load.LoadFailed):
        store.load(logs, RunSchedule.single(dt.datetime(2018, 11, 1)))


def test_rerun_with_long_lookback_applies_only_missed_versions(spark, tiny_dir):
    src = SourceSet(spark, tiny_dir)
    store = load.RawStore(spark, tempfile.mkdtemp(prefix="agora-store-"))
    store.load(src.change_logs, RunSchedule.daily(dt.date(2016, 10, 2), dt.date(2018, 11, 10)))
    missed = {}
    for name, spec in CHANGE_LOGS.items():
        newest = src.current(name).select(*spec.key, F.col("updated_at").alias("u"))
        raw = store.raw(name).select(*spec.key, F.col("_src_updated_at").alias("r"))
        missed[name] = newest.join(raw, list(spec.key), "left").filter(F.col("r").isNull() | (F.col("u") > F.col("r"))).count()
    store.load(src.change_logs, RunSchedule.single(dt.datetime(2018, 11, 11)), dt.timedelta(days=3653))
    last = store.run_log().orderBy(F.col("watermark_to").desc()).first()
    assert dict(last.applied) == missed
    store.load(src.change_logs, RunSchedule.single(dt.datetime(2018, 11, 12)), dt.timedelta(days=3653))
    again = store.run_log().orderBy(F.col("watermark_to").desc()).first()
    assert set(dict(again.applied).values()) == {0}


def test_odd_rows_replay(spark):
    odd = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd")
    odd = odd if os.path.isdir(odd) else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd sample")
    spec = CHANGE_LOGS["order_payments"]
    log_df = SourceSet(spark, odd).log("order_payments")
    schedule = RunSchedule(dt.datetime(2016, 10, 2), dt.timedelta(days=5), 160)
    cutoffs = [schedule.cutoff(i) for i in range(1, schedule.count + 1)]
    want_raw, want_runs = brute_force(log_df.toPandas(), list(spec.key), cutoffs, TEN_MIN)
    got_raw, got_runs = _spark_result(spark, log_df, spec, schedule, TEN_MIN)
    assert got_raw == want_raw and got_runs == want_runs


SELLER_LOG = "seller_id string, zip_code_prefix string, city string, state string, created_at timestamp_ntz, updated_at timestamp_ntz, committed_at timestamp_ntz"


def _seller(key, city, day, committed=None):
    """One made-up version of a seller, changed on a day of January 2020."""
    at = dt.datetime(2020, 1, day)
    return (key, "01000", city, "SP", dt.datetime(2020, 1, 1), at, dt.datetime(2020, 1, committed or day))


def test_a_log_without_a_hot_key_is_shuffled_once(spark, monkeypatch):
    rows = [_seller(k, c, d) for k, c, d in (("a", "x", 1), ("a", "y", 2), ("b", "x", 1), ("b", "x", 1))]
    log, spec = spark.createDataFrame(rows, SELLER_LOG), CHANGE_LOGS["sellers"]
    schedule = RunSchedule.daily(dt.date(2020, 1, 1), dt.date(2020, 1, 5))

    def reads():
        found = load.windowed_reads(load.dealt_by_key(log, spec), spec, schedule)
        return found._jdf.queryExecution().executedPlan().toString().count("Exchange"), sorted(map(str, found.collect()))

    once, dealt = reads()
    monkeypatch.setattr(load, "HOT_ROWS", 1)
    reduced_first, hot = reads()
    assert (once, reduced_first) == (1, 2)
    assert dealt == hot


def test_a_dealt_log_gives_the_same_reads_without_an_aggregate(spark):
    # Made-up versions: two in one run, a copy, a late commit that a newer version overtook, and a row without a key.
    rows = [_seller("a", "x", 1), _seller("a", "y", 1, 3), _seller("a", "z", 2), _seller("a", "z", 2), _seller("b", "x", 2), _seller("b", "y", 4), _seller(None, "x", 1)]
    log, spec = spark.createDataFrame(rows, SELLER_LOG), CHANGE_LOGS["sellers"]
    schedule, lookback = RunSchedule.daily(dt.date(2020, 1, 1), dt.date(2020, 1, 5)), dt.timedelta(days=3)
    by_key = load.dealt_by_key(log, spec)
    reduced, sorted_once = (load.windowed_reads(by_key, spec, schedule, lookback, dealt=dealt) for dealt in (False, True))
    assert "Aggregate" not in sorted_once._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, sorted_once.collect())) == sorted(map(str, reduced.collect()))


def test_the_raw_tables_of_a_first_load_are_read_without_a_shuffle(spark):
    root = tempfile.mkdtemp(prefix="agora-first-")
    store = load.RawStore(spark, f"{root}/store")
    # Made-up versions: the older one of "a" is committed after the newer one was applied.
    log = spark.createDataFrame([_seller("a", "late", 1, 3), _seller("a", "new", 2), _seller("b", "old", 1), _seller("b", "new", 4)], SELLER_LOG)
    first = store.load({"sellers": log}, RunSchedule.daily(dt.date(2020, 1, 1), dt.date(2020, 1, 5)), dt.timedelta(days=3))
    raw = store.raw("sellers")
    assert "Exchange" not in raw._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.seller_id, r.city) for r in raw.collect()) == [("a", "new"), ("b", "new")]
    applied = store.delta("sellers", first.batch_id)
    assert sorted((r.seller_id, r.city, r.run_no) for r in applied.collect()) == [("a", "new", 2), ("b", "new", 4), ("b", "old", 1)]
    counts = store.run_log().orderBy("watermark_to").collect()
    assert [(r.extracted["sellers"], r.applied["sellers"]) for r in counts] == [(1, 1), (2, 1), (2, 0), (2, 1), (2, 0)]


def test_a_long_lookback_adds_only_new_versions_with_all_their_columns(spark):
    spec, root = CHANGE_LOGS["sellers"], tempfile.mkdtemp(prefix="agora-reread-")
    store = load.RawStore(spark, f"{root}/store")
    late = _seller("b", "late", 2, committed=4)
    log = spark.createDataFrame([_seller("a", "old", 1), _seller("a", "new", 2), _seller("b", "old", 1), late, late, _seller(None, "nobody", 1)], SELLER_LOG)
    store.load({"sellers": log}, RunSchedule.daily(dt.date(2020, 1, 1), dt.date(2020, 1, 5)))
    assert {r.seller_id: r.city for r in store.raw("sellers").collect()} == {"a": "new", "b": "old", None: "nobody"}
    again = store.load({"sellers": log}, RunSchedule.single(dt.datetime(2020, 1, 6)), dt.timedelta(days=3653))
    added = store.delta("sellers", again.batch_id).drop("run_no").collect()
    assert sorted((r.seller_id or "", r.zip_code_prefix, r.city, r.state) for r in added) == [("", "01000", "nobody", "SP"), ("b", "01000", "late", "SP")]
    assert {r.seller_id: r.city for r in store.raw("sellers").collect()} == {"a": "new", "b": "late", None: "nobody"}
    counts = store.run_log().orderBy("watermark_to").collect()[-1]
    assert (counts.extracted["sellers"], counts.applied["sellers"]) == (3, 2)
