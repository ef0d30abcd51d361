"""Physical plans: filters reach the scan, columns are pruned, no join emits all pairs."""

from __future__ import annotations

import re

from agora import jobs


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")  # show all pushed filters
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_of_filter_is_pushed_and_columns_pruned(spark, small_dir):
    plan = _plan(jobs.changes_between(spark, small_dir))
    assert "LessThanOrEqual(updated_at,2018-03-08T00:00)" in plan and "GreaterThan(updated_at,2018-03-01T00:00)" in plan
    assert "ReadSchema: struct<order_id:string,updated_at:timestamp_ntz>" in plan


def test_point_in_time_join_is_an_equi_join(spark, small_dir):
    plan = _plan(jobs.point_in_time_join(spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_newest_version_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.stg_reviews(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_cartesian_products_in_reports(spark, small_dir):
    for q in (jobs.sliced_kpis, jobs.report_total_check, jobs.seller_region_view, jobs.sales_trend_table,
              jobs.reconcile_source_totals):
        plan = _plan(q(spark, small_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, q.__name__


def test_reports_read_only_the_tables_they_need(spark, small_dir):
    needed = {
        jobs.order_count: {"order_headers"},
        jobs.late_delivery_pct: {"order_headers"},
        jobs.total_revenue: {"order_headers", "order_items"},
        jobs.seller_totals: {"order_headers", "order_items", "order_reviews", "sellers"},
    }
    for q, tables in needed.items():
        assert {re.search(r"(\w+)\.parquet", f)[1] for f in q(spark, small_dir).inputFiles()} == tables, q.__name__
