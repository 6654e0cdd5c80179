"""Live jobs with ids that floating-point numbers cannot tell apart, over several batches and a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from querylens.operators import marts
from querylens.streaming import live
from tests.fixture import frames

BIG = 1 << 60
IDS = ["query_id", "session_id", "user_id", "parent_query_id", "click_id", "result_id"]


@pytest.fixture()
def log(spark):
    """The hand-made log with large ids."""
    return {name: df.select(*((F.col(c) + BIG).alias(c) if c in IDS else F.col(c) for c in df.columns))
            for name, df in frames(spark).items()}


def in_two_runs(log, folder, job):
    """Deliver the log in five files, the last two after the job has run once."""
    def deliver(name, condition):
        log[name].where(condition).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    deliver("click_events", "dwell_time_ms > 100000")
    deliver("queries", F.col("query_id") < BIG + 104)
    deliver("click_events", "dwell_time_ms < 100000")
    job()
    deliver("queries", F.col("query_id") >= BIG + 103)
    deliver("click_events", "dwell_time_ms IS NULL OR dwell_time_ms < 5000")
    return job()


def test_kpis(spark, scratch, log):
    target = live.LiveStore(f"{scratch}/live")
    row = in_two_runs(log, scratch, lambda: live.live_kpis(spark, scratch, target, 1)).first()
    assert (row.total_queries, row.total_clicks, row.clicked_queries, row.zero_result_queries, row.abandoned_queries) == (7, 6, 3, 2, 2)


def test_attribution(spark, scratch, log):
    log["click_events"] = log["click_events"].withColumn("clicked_at", F.lit("2024-01-08 09:05:00 UTC").cast("timestamp"))
    target = live.LiveStore(f"{scratch}/live")
    rows = in_two_runs(log, scratch, lambda: live.click_attribution(spark, scratch, target, 1)).collect()
    assert {r.query_id - BIG: (r.prompt_clicks, r.late_clicks) for r in rows} == {
        100: (0, 3), 101: (0, 1), 102: (0, 0), 103: (2, 0), 104: (0, 0), 105: (0, 0), 106: (0, 0)}


def test_daily_summary(spark, scratch, log):
    target = live.LiveStore(f"{scratch}/live")
    got = in_two_runs(log, scratch, lambda: live.daily_summary(spark, scratch, log["sessions"], log["users"], target, 1))
    staged = marts.stage_query_events(log["queries"], log["sessions"], log["users"], log["click_events"])
    want = marts.daily_summary(staged)
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
