"""Stored marts against the hand-made log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from querylens.operators import marts
from querylens.plans.reconciling import reconcile, recomputed_marts
from tests.fixture import frames

RUN_DATES = (dt.date(2024, 1, 7), dt.date(2024, 1, 8))


def _found(df):
    return {(r.mart, str(r.mart_date), r.query_text_normalized): (r.status, r.differing) for r in df.collect()}


def test_every_kind_of_row(spark):
    t = frames(spark)
    queries = t["queries"].withColumn("query_text_normalized", F.when(F.col("query_id") != 105, F.col("query_text_normalized")))
    staged = marts.stage_query_events(queries, t["sessions"], t["users"], t["click_events"])
    daily, top = recomputed_marts(staged, RUN_DATES)

    same = _found(reconcile(staged, daily, top.union(top), RUN_DATES))
    assert set(map(str, same.values())) == {"('equal', [])"} and len(same) == daily.count() + top.count()
    assert ("top_queries", "2024-01-01", None) in same

    first = F.col("summary_date") == "2024-01-01"
    outdated = (daily.where("summary_date != '2024-01-07'")
                .withColumn("total_clicks", F.when(first, 99).otherwise(F.col("total_clicks")))
                .withColumn("avg_response_time_ms", F.when(~first, F.col("avg_response_time_ms"))))
    unbacked = top.where("query_text_normalized IS NULL").withColumn("window_start", F.lit(dt.date(2023, 1, 1)))
    got = _found(reconcile(staged, outdated, top.where("query_text_normalized IS NOT NULL").union(unbacked), RUN_DATES))
    changes = {key: value for key, value in got.items() if value != ("equal", [])}
    assert changes == {
        ("daily_summary", "2024-01-01", None): ("differs", ["avg_response_time_ms", "total_clicks"]),
        ("daily_summary", "2024-01-07", None): ("missing", []),
        ("top_queries", "2024-01-01", None): ("missing", []),
        ("top_queries", "2023-01-01", None): ("unbacked", [])}
