"""Storage helpers, daily-series helpers and rule enforcement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from querylens.operators import quality, timeseries
from querylens.sources import dashboard_files, ingest, store
from tests import fixture


def test_materialize_keeps_or_refreshes(spark, scratch):
    path = f"{scratch}/m"
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,)], "x int")
    assert store.materialize_table(spark, first, path).first()[0] == 1
    assert store.materialize_table(spark, second, path, "ignore").first()[0] == 1
    assert store.materialize_table(spark, second, path, "overwrite").first()[0] == 2


def test_read_csv_skips_empty_lines(spark, scratch):
    path = f"{scratch}/plain.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a,b\n1,x\n\n2,\n,\n")
    rows = dashboard_files.read_csv(spark, path, "a INT, b STRING").collect()
    assert [tuple(r) for r in rows] == [(1, "x"), (2, None)]


def test_rolling_metric_counts_calendar_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 3), 2),
                                (dt.date(2024, 1, 9), 4)], "d date, v long")
    got = [r["v_7d"] for r in timeseries.rolling_metric(df, "d", "v", 7).orderBy("d").collect()]
    assert got == [1, 3, 6]


def test_date_spine_is_gap_free(spark):
    spine = timeseries.date_spine(spark, dt.date(2024, 2, 27), dt.date(2024, 3, 1), keys={"k": ["a", "b"]})
    assert spine.count() == 8
    assert timeseries.date_spine(spark, dt.date(2024, 3, 2), dt.date(2024, 3, 1)).count() == 0


def test_enforce_fails_or_warns(spark):
    counts = spark.createDataFrame([("r_fail", 2), ("r_warn", 1), ("r_ok", 0)], "rule string, violations long")
    with pytest.raises(quality.ConstraintViolation, match="r_fail: 2"):
        quality.enforce(counts, {"r_fail": "fail", "r_warn": "warn"})
    assert quality.enforce(counts, {"r_fail": "ignore"}) == [("r_fail", 2), ("r_warn", 1)]


def test_check_constraints_on_fixture(spark):
    t = fixture.frames(spark)
    counts = {r[0]: r[1] for r in quality.check_constraints(t).collect()}
    assert counts["queries_query_id_unique"] == 0
    assert counts["queries_session_id_in_sessions"] == 0
    assert counts["click_events_user_id_not_null"] == 6
    assert len(counts) == 15


def test_ingest_rejects_missing_columns(spark, scratch):
    root = fixture.write_fixture(spark, f"{scratch}/log")
    spark.read.parquet(f"{root}/users.parquet").drop("device_type").write.mode("overwrite") \
        .parquet(f"{scratch}/log2/users.parquet")
    for name in ("sessions", "queries", "search_results", "click_events"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{scratch}/log2/{name}.parquet")
    with pytest.raises(ingest.SchemaMismatch, match="users.device_type is missing"):
        ingest.ingest_raw_log(spark, f"{scratch}/log2", f"{scratch}/out")
    assert not store.exists(spark, f"{scratch}/out")


def test_monthly_layout(spark, scratch):
    t = fixture.frames(spark)
    ingest.write_partitioned_log(t["queries"], f"{scratch}/by_month", grain="month")
    months = {r[0] for r in spark.read.parquet(f"{scratch}/by_month").select("query_month").distinct().collect()}
    assert months == {dt.date(2024, 1, 1)}


def test_scale_settings_size_partitions():
    from querylens.session import scale_settings
    assert scale_settings(100 * 1024 ** 4)["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (256 * 1024 ** 2))
    assert scale_settings(10)["spark.sql.shuffle.partitions"] == "200"


def test_staging_plan_does_not_depend_on_the_number_of_users(spark):
    from querylens.operators.marts import stage_query_events
    t = fixture.frames(spark)
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in t["users"].schema if f.name != "user_id"]
    many_users = spark.range(200_000).select(F.col("id").alias("user_id"), *blank)
    for users in (t["users"], many_users):
        staged = stage_query_events(t["queries"], t["sessions"], users, t["click_events"])
        assert staged._jdf.queryExecution().optimizedPlan().toString().count("Join") == 4


def test_configured_rule_stops_the_check(spark, scratch):
    from querylens.plans import derived
    root = fixture.write_fixture(spark, f"{scratch}/log")
    assert derived.check_constraints(spark, root).count() == 15
    with pytest.raises(quality.ConstraintViolation, match="click_events_user_id_not_null: 6"):
        derived.check_constraints(spark, root, {"click_events_user_id_not_null": "fail"})
