"""The scheduled refresh stops at a failing step, goes on after a crash, and has a command line."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agora import cli, jobs
from agora.plans.scheduled_refresh import STEPS, Refresh
from agora.sources.changelog import SourceSet
from tests import fixture

T = dt.datetime


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """The made-up marketplace without an order whose stages are out of order."""
    folder = tmp_path_factory.mktemp("source")
    for name, rows in fixture.build(spark).items():
        if "order_id" in rows.columns:
            rows = rows.filter("order_id <> 'o3'")
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _steps(job, cutoff):
    rows = {r.step: (r.starts, r.status, r.result) for r in job.report().collect() if r.cutoff == cutoff}
    return [rows.get(step) for step in STEPS]


def test_command_line_tells_failure_by_its_exit_code(spark, source, tmp_path, capsys):
    where = ["--source", source, "--root", str(tmp_path / "warehouse")]
    assert cli.main(["reconcile", *where], spark) == 1
    assert cli.main(["export", *where, "--out", str(tmp_path / "csv")], spark) == 1
    assert cli.main(["load", *where, "--cutoff", "2017-04-01"], spark) == 0
    assert cli.main(["reconcile", *where, "--raw-only"], spark) == 0
    job = Refresh(spark, str(tmp_path / "warehouse"), SourceSet(spark, source))
    job.store.rewrite(lambda name, rows: rows.limit(0) if name == "sellers" else rows)
    assert cli.main(["reconcile", *where, "--raw-only"], spark) == 1
    assert "sellers.missing: 2.00 against 0.00" in capsys.readouterr().out


def test_a_failed_gate_skips_the_later_steps(spark, source, tmp_path):
    class Damaged(SourceSet):
        """The source with a payment type that no list knows."""

        def log(self, name):
            rows = super().log(name)
            return rows.withColumn("payment_type", F.lit("gold")) if name == "order_payments" else rows

    job = Refresh(spark, str(tmp_path), Damaged(spark, source))
    assert not job.run(T(2017, 4, 1)) and not job.run(T(2017, 4, 1))
    assert _steps(job, T(2017, 4, 1))[3:] == [(1, "failed", 1), (0, "skipped", None)]


def test_interrupted_and_resumed_refreshes_of_the_sample(spark, tiny_dir):
    rows = {(r.cutoff.month, r.step): r for r in jobs.resumable_refresh(spark, tiny_dir).collect()}
    assert len(rows) == 2 * len(STEPS)
    for month in (6, 11):
        status = [rows[month, s].status for s in STEPS]
        assert status[:3] == ["done"] * 3 and (status[4] == "skipped") == (status[3] == "failed")
        assert [rows[month, s].starts for s in STEPS] == [1, 1, 1 + (month == 11), 1, int(status[4] != "skipped")]
        assert (rows[month, "check"].result > 0) == (status[3] == "failed")
    assert rows[11, "snapshot"].result > rows[6, "snapshot"].result
