"""Streaming upserts settle to the newest version per key, across restarts and any split."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from agora.operators.versions import newest_per_key
from agora.schemas import CHANGE_LOGS
from agora.sources.changelog import SourceSet
from agora.plans.warehouse import MODEL_NAMES
from agora.streaming import refresh, upsert
from tests import fixture


def test_upsert_survives_restarts_and_any_order(spark, tiny_dir):
    spec = CHANGE_LOGS["order_reviews"]
    log = SourceSet(spark, tiny_dir).log("order_reviews")
    incoming = tempfile.mkdtemp(prefix="agora-stream-in-")
    # Split the log into files in an order unrelated to versions: newest rows first.
    parts = log.withColumn("_part", F.pmod(F.hash("review_id"), F.lit(4)))
    for p in (3, 1, 0, 2):
        parts.filter(F.col("_part") == p).drop("_part").orderBy(F.col("updated_at").desc()).coalesce(1).write.parquet(
            f"{incoming}/part{p}"
        )
    root, ckpt = tempfile.mkdtemp(prefix="agora-stream-"), tempfile.mkdtemp(prefix="agora-stream-ckpt-")
    glob = f"{incoming}/part*"
    # Two restarts: each run drains what is there from the same checkpoint.
    for _ in range(3):
        for q in upsert.start_upserts(spark, {"order_reviews": glob}, root, ckpt, max_files=1):
            q.awaitTermination()
    table = upsert.VersionedTable(spark, f"{root}/order_reviews", spec)
    got = table.current()
    want = newest_per_key(log, spec.key)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert table.commits().count() == 4
    # Replaying a committed micro-batch applies nothing.
    assert table.upsert(log, 0) == 0


def test_refresh_checks_the_models_it_has_written(spark, tmp_path):
    for name, rows in fixture.build(spark).items():
        if "order_id" in rows.columns:
            rows = rows.filter("order_id <> 'o3'")  # the order whose stages are out of order
        rows.write.parquet(f"{tmp_path}/source/{name}.parquet")
    job = refresh.RefreshJob(spark, f"{tmp_path}/out", SourceSet(spark, f"{tmp_path}/source").log("category_translation"))
    paths = {name: f"{tmp_path}/source/{name}.parquet*" for name in CHANGE_LOGS}
    refresh.start_refresh(spark, paths, job, f"{tmp_path}/checkpoint").awaitTermination()
    assert [(r.batch_id, r.gate_errors, r.gate_status, r.reconcile_ok) for r in job.results().collect()] == [(0, 0, "pass", True)]
    [build] = os.listdir(f"{tmp_path}/out/models")
    assert set(MODEL_NAMES) <= set(os.listdir(f"{tmp_path}/out/models/{build}"))
