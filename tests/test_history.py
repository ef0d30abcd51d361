"""Snapshot history: the set-based replay equals running the snapshot run by run."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from agora.plans import history
from agora.plans.history_store import HistoryStore
from agora.plans.schedule import RunSchedule
from agora.schemas import CUSTOMERS
from agora.sources.changelog import SourceSet


def test_replay_equals_step_by_step_snapshots(spark, tiny_dir):
    log = SourceSet(spark, tiny_dir).log("customers")
    schedule = RunSchedule(dt.datetime(2016, 10, 2), dt.timedelta(days=30), 26)
    hist = spark.createDataFrame([], history.replay_snapshots(log, schedule).schema)
    store = tempfile.mkdtemp(prefix="agora-history-")
    for i in range(1, schedule.count + 1):
        # Each run stores the history as a table, the way a scheduled snapshot job does.
        hist = history.snapshot_step(hist, history.state_at_cutoff(log, schedule.cutoff(i)))
        hist.coalesce(2).write.parquet(f"{store}/run={i}")
        hist = spark.read.parquet(f"{store}/run={i}")
    replayed = history.replay_snapshots(log, schedule)
    assert hist.exceptAll(replayed).count() == 0 and replayed.exceptAll(hist).count() == 0


def _customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS.source_schema)


def test_moves_between_snapshots_and_back(spark):
    t = dt.datetime
    # Made-up person: moves A -> B -> A, and B -> C within one day (one snapshot sees only C).
    rows = [
        ("u1", "01001", "sao paulo", "sp", t(2017, 1, 1, 10), t(2017, 1, 1, 10), t(2017, 1, 1, 10), t(2017, 1, 1, 10)),
        ("u1", "02002", "rio", "rj", t(2017, 2, 1, 9), t(2017, 1, 1, 10), t(2017, 2, 1, 9), t(2017, 2, 1, 9)),
        ("u1", "01001", "sao paulo", "sp", t(2017, 3, 1, 9), t(2017, 1, 1, 10), t(2017, 3, 1, 9), t(2017, 3, 1, 9)),
        ("u1", "03003", "x", "MG", t(2017, 3, 1, 15), t(2017, 1, 1, 10), t(2017, 3, 1, 15), t(2017, 3, 1, 15)),
        ("u1", "03003", "X  ", "MG", t(2017, 3, 1, 15), t(2017, 1, 1, 10), t(2017, 3, 5, 15), t(2017, 3, 5, 15)),
    ]
    log = _customers(spark, rows)
    true_v = history.address_versions(log).orderBy("version_no").collect()
    assert [(v.zip_code_prefix, v.effective_at) for v in true_v] == [
        ("01001", t(2017, 1, 1, 10)), ("02002", t(2017, 2, 1, 9)), ("01001", t(2017, 3, 1, 9)), ("03003", t(2017, 3, 1, 15)),
    ]
    assert true_v[-1].ends_at is None and true_v[0].ends_at == t(2017, 2, 1, 9)
    snap = history.replay_snapshots(log, RunSchedule.daily(dt.date(2016, 12, 1), dt.date(2017, 4, 1)))
    got = snap.orderBy("valid_from").collect()
    assert [(r.zip_code_prefix, r.city, r.state, r.valid_from, r.valid_to) for r in got] == [
        ("01001", "Sao Paulo", "SP", t(2017, 1, 1, 10), t(2017, 2, 1, 9)),
        ("02002", "Rio", "RJ", t(2017, 2, 1, 9), t(2017, 3, 1, 15)),
        ("03003", "X", "MG", t(2017, 3, 1, 15), None),
    ]
    dim = history.dim_customer(snap)
    first = dim.orderBy("address_effective_at").first()
    assert first.valid_from == t(1900, 1, 1) and dim.filter("is_current").count() == 1
    assert set(r.version_count for r in dim.collect()) == {3}
    state = history.customer_state_as_of(history.address_versions(log), t(2017, 2, 15))
    assert state.first().zip_code_prefix == "02002"


def test_snapshot_rerun_changes_nothing(spark, tiny_dir):
    log = SourceSet(spark, tiny_dir).log("customers")
    cutoff = dt.datetime(2018, 1, 1)
    state = history.state_at_cutoff(log, cutoff)
    h1 = history.snapshot_step(spark.createDataFrame([], history.replay_snapshots(log, RunSchedule.single(cutoff)).schema), state)
    h2 = history.snapshot_step(h1, state)
    assert h1.exceptAll(h2).count() == 0 and h2.exceptAll(h1).count() == 0
    assert h2.filter(F.col("valid_to").isNull()).count() == h2.select("customer_unique_id").distinct().count()


def test_stored_history_goes_on_in_a_new_session_and_writes_only_moves(spark, tiny_dir, tmp_path):
    log = SourceSet(spark, tiny_dir).log("customers")
    schedule = RunSchedule(dt.datetime(2016, 10, 2), dt.timedelta(days=90), 9)
    HistoryStore(spark, str(tmp_path)).backfill(log, RunSchedule(schedule.first, schedule.step, 6))
    for run in (7, 8, 9, 9, 7):
        new = HistoryStore(spark, str(tmp_path)).snapshot(log, schedule.cutoff(run))
    assert not new  # an earlier run again changes nothing
    stored, replayed = HistoryStore(spark, str(tmp_path)), history.replay_snapshots(log, schedule)
    assert stored.cutoff == schedule.last
    assert stored.current().exceptAll(replayed).count() == 0 and replayed.exceptAll(stored.current()).count() == 0
    last = spark.read.parquet(f"{tmp_path}/address_history/v=4")
    moved_or_new = replayed.filter(F.col("valid_from") > F.lit(schedule.cutoff(8) - dt.timedelta(days=5))).select("customer_unique_id").distinct()
    assert last.join(moved_or_new, "customer_unique_id", "left_anti").count() == 0
