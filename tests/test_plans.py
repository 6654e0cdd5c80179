"""Physical plans: JVM-only expressions, pushed filters, pruned columns, no lone windows."""

from __future__ import annotations

import importlib

import pytest

from querylens.plans import derived, reports

BATCH_JOBS = [
    (reports, "ctr_by_query"), (reports, "ctr_by_query_recent"), (reports, "session_funnel"),
    (reports, "top_queries_rolling"), (reports, "position_bias"), (reports, "dash_kpis"),
    (reports, "user_activity_summary"), (reports, "country_daily_breakdown"),
    (reports, "expected_clicks"), (derived, "cohort_retention"), (derived, "sessionize_queries"),
    (derived, "check_constraints"), (derived, "term_interest_vs_volume"),
    (derived, "link_reformulations"), (reports, "zero_result_texts_weekly"),
]


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("module,name", BATCH_JOBS)
def test_no_python_in_batch_plans(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_time_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reports.ctr_by_query_recent(spark, sf001))
    scan = next(line for line in plan.splitlines() if "queries.parquet" in line)
    assert "GreaterThan(result_count,0)" in scan and "GreaterThanOrEqual(submitted_at," in scan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.zero_result_rate_daily(spark, sf001))
    assert "ReadSchema: struct<query_id:bigint,submitted_at:timestamp,result_count:int>" in plan


@pytest.mark.parametrize("module,name", BATCH_JOBS)
def test_deduplication_is_hash_based(spark, sf001, module, name):
    assert "SortAggregate" not in _plan(getattr(module, name)(spark, sf001))


def test_windows_over_raw_rows_are_partitioned(spark, sf001):
    """A window without PARTITION BY would pull every row into one task."""
    for module, name in BATCH_JOBS:
        plan = _plan(getattr(module, name)(spark, sf001))
        for line in plan.splitlines():
            if "Window [" in line and "SinglePartition" in line:
                pytest.fail(f"{name}: {line}")


def test_partition_filter_prunes_days(spark, sf001):
    layout = importlib.import_module("querylens.plans.loading").partitioned_log_layout(spark, sf001)
    one_day = layout.where("query_date = DATE'2024-02-01'")
    formatted = spark.sparkContext._jvm.PythonSQLUtils.explainString(
        one_day._jdf.queryExecution(), "formatted")
    filters = [line for line in formatted.splitlines() if line.startswith("PartitionFilters:")]
    assert filters and "query_date" in filters[0] and "2024-02-01" in filters[0]
    days = {r[0] for r in one_day.select("query_date").distinct().collect()}
    assert days == {importlib.import_module("datetime").date(2024, 2, 1)}
