"""Approximate operators against exact answers over the sf0.01 log."""

from __future__ import annotations

from pyspark.sql import functions as F

from querylens.functions import utc_date
from querylens.operators import approx
from querylens.sources import LogTables
from tests.fixture import frames


def test_daily_unique_users_within_bounds(spark, sf001):
    q = LogTables(spark, sf001).queries
    exact = {r[0]: r[1] for r in q.groupBy(utc_date(F.col("submitted_at"))).agg(
        F.count_distinct("user_id")).collect()}
    for r in approx.approx_daily_unique_users(q).collect():
        truth = exact[r["query_date"]]
        if truth <= 100:
            assert r["approx_unique_users"] == truth
        else:
            assert abs(r["approx_unique_users"] - truth) <= 0.05 * truth


def test_latency_quantiles_rank_error(spark, sf001):
    q = LogTables(spark, sf001).queries.dropDuplicates(["query_id"]).where("response_time_ms IS NOT NULL")
    values = {}
    for cat, rt in q.select("query_category", "response_time_ms").collect():
        values.setdefault(cat, []).append(rt)
    for r in approx.approx_latency_quantiles(LogTables(spark, sf001).queries).collect():
        xs = sorted(values[r["query_category"]])
        n = len(xs)
        assert r["latencies"] == n
        for p, col in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            v = r[col]
            ranks = [i for i, x in enumerate(xs, start=1) if x == v]
            assert ranks, (col, v)
            assert min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_top_texts_cover_heavy_hitters(spark, sf001):
    q = LogTables(spark, sf001).queries.dropDuplicates(["query_id"])
    n = q.count()
    truth = {r[0]: r[1] for r in q.where("query_text_normalized IS NOT NULL")
             .groupBy("query_text_normalized").count().collect()}
    got = {r[0]: r[1] for r in approx.approx_top_texts(LogTables(spark, sf001).queries).collect()}
    for text, c in truth.items():
        if c >= 0.01 * n:
            assert text in got
        if c < 0.005 * n:
            assert text not in got
    for text, c in got.items():
        assert abs(c - truth[text]) <= 0.001 * n


def test_user_sketches_are_kept_per_day_not_per_query(spark):
    plan = approx.approx_daily_unique_users(frames(spark)["queries"])._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line and "Aggregate(keys=" in line]
    assert sketches and not any("query_id" in line.split("functions=")[0] for line in sketches)
