"""Command line of the warehouse: ``python -m agora <command>``.

Every command works on the warehouse stored under ``--root``. The exit code is 0 when the
command did its work and every check passed, and 1 when a step or a check failed.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from agora.plans.schedule import RunSchedule
from agora.plans.scheduled_refresh import Refresh
from agora.plans.warehouse import MODEL_NAMES
from agora.sources import csv_io
from agora.sources.changelog import SourceSet


def _refresh(job: Refresh, args) -> bool:
    passed = job.run(args.cutoff)
    _status(job, args)
    return passed


def _load(job: Refresh, args) -> bool:
    run = job.store.load(job.sources.change_logs, RunSchedule.single(args.cutoff), job.lookback)
    print(f"batch {run.batch_id}: {run.watermark_from} to {run.watermark_to}")
    return True


def _reconcile(job: Refresh, args) -> bool:
    watermark = job.store.watermark()
    if watermark is None:
        print("nothing is loaded yet")
        return False
    checks = job.audit(watermark, args.raw_only).filter(F.col("check_name") != "overall").orderBy("check_name").collect()
    failed = [c for c in checks if not c["ok"]]
    for c in failed:
        print(f"{c['check_name']}: {c['source_value']} against {c['target_value']}")
    print(f"{len(checks) - len(failed)} of {len(checks)} checks passed at {watermark}")
    return not failed


def _status(job: Refresh, args) -> bool:
    for r in job.report().orderBy("cutoff", "step").collect():
        print(f"{r['cutoff']}  {r['step']:<10} {r['status'] or 'running':<8} {'' if r['result'] is None else r['result']}")
    return True


def _export(job: Refresh, args) -> bool:
    build = job.models()
    if build is None:
        print("no finished build yet")
        return False
    for r in csv_io.export_csv({name: build.read(name) for name in MODEL_NAMES}, args.out).collect():
        print(f"{r['model_name']}: {r['rows_written']} rows")
    return True


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="agora", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--source", required=True, help="folder with the source tables as <name>.parquet")
    shared.add_argument("--root", required=True, help="folder of the stored warehouse, shared by all executors")
    shared.add_argument("--lookback-minutes", type=float, default=10, help="how far a load reads back for late commits")
    commands = parser.add_subparsers(dest="command", required=True)

    def add(name, action, text):
        command = commands.add_parser(name, parents=[shared], help=text)
        command.set_defaults(action=action)
        return command

    for name, action, text in (
        ("refresh", _refresh, "load, snapshot, build, check and reconcile for one cutoff, or go on with it"),
        ("load", _load, "load the raw tables up to a cutoff"),
    ):
        add(name, action, text).add_argument("--cutoff", type=datetime.fromisoformat, required=True)
    add("reconcile", _reconcile, "compare the stored tables with the source").add_argument("--raw-only", action="store_true")
    add("status", _status, "list the refreshes and their steps")
    add("export", _export, "write the newest models as CSV").add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("agora").getOrCreate()
    job = Refresh(spark, args.root, SourceSet(spark, args.source), timedelta(minutes=args.lookback_minutes))
    return 0 if args.action(job, args) else 1
