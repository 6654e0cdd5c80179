"""Days that fail their tests are held back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from querylens import schemas
from querylens.plans.publishing import PUBLISHED, check_days, publish_days
from tests.fixture import frames, ts


def _published(spark, table):
    return {(r.query_id, r.query_text) for r in spark.read.schema(PUBLISHED).parquet(table).collect()}


def test_failing_days_keep_what_was_published(spark, scratch):
    t, table = frames(spark), f"{scratch}/queries"
    report = publish_days(spark, t["queries"].union(t["queries"]), t["users"], table)
    assert {str(r.query_date): (r.queries, r.status) for r in report.collect()} == {
        "2024-01-01": (4, "pass"), "2024-01-07": (1, "pass"), "2024-01-08": (2, "pass")}
    first = _published(spark, table)
    assert first == {(r.query_id, r.query_text) for r in t["queries"].collect()}

    # The texts of one day are lost, and those of another change.
    day = F.to_date("submitted_at")
    changed = t["queries"].withColumn("query_text", F.when(day == "2024-01-08", F.lit("new")).when(day == "2024-01-07", F.col("query_text")))
    report = publish_days(spark, changed, t["users"], table)
    assert {str(r.query_date): r.status for r in report.collect()} == {"2024-01-01": "fail", "2024-01-07": "pass", "2024-01-08": "pass"}
    assert _published(spark, table) == {(i, "new" if i in (103, 105) else text) for i, text in first}


def test_severities(spark):
    t = frames(spark)
    users = t["users"].where("user_id != 2")
    levels = {"unknown_user": "error"}
    assert {r.status for r in check_days(t["queries"], users).where("unknown_user > 0").collect()} == {"warn"}
    assert {r.status for r in check_days(t["queries"], users, levels).where("unknown_user > 0").collect()} == {"fail"}
    assert {r.status for r in check_days(t["queries"], users, {"unknown_user": "ignore"}).collect()} == {"pass"}
    with pytest.raises(ValueError):
        check_days(t["queries"], users, {"unknown_user": "fatal"})


def test_nothing_passes(spark, scratch):
    bad = spark.createDataFrame([(1, 1, 1, None, None, ts("2024-01-01 00:00:00"), 1, False, None, 1, 1, None)], schemas.QUERIES)
    report = publish_days(spark, bad, frames(spark)["users"], f"{scratch}/queries").collect()
    assert [(r.missing_text, r.status) for r in report] == [(1, "fail")]
