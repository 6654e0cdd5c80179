"""The nightly job: reruns, stops, failures and incremental refresh on the hand-built log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from querylens import schemas
from querylens.plans import marts, nightly
from querylens.sources import LogTables
from tests import fixture

RUN_DATE = dt.date(2024, 1, 8)


def _marts(spark, target):
    out = {}
    for path, schema in [(target.daily_summary, schemas.DAILY_SUMMARY),
                         (target.top_queries, schemas.TOP_QUERIES),
                         (target.device_breakdown, schemas.DEVICE_BREAKDOWN)]:
        out[path.rsplit("/", 1)[-1]] = sorted(
            (tuple(r) for r in nightly.read_mart(spark, path, schema).collect()), key=repr)
    return out


@pytest.fixture()
def log(spark, scratch):
    root = fixture.write_fixture(spark, f"{scratch}/log")
    return LogTables(spark, root)


def test_rerun_equals_one_run(spark, scratch, log):
    once = nightly.MartStore(f"{scratch}/once")
    nightly.run_nightly(spark, log, once, RUN_DATE)
    twice = nightly.MartStore(f"{scratch}/twice")
    nightly.run_nightly(spark, log, twice, RUN_DATE)
    audit = nightly.run_nightly(spark, log, twice, RUN_DATE).first()
    assert audit["status"] == "success" and audit["rows_processed"] == 7 and audit["duration_ms"] >= 0
    assert _marts(spark, once) == _marts(spark, twice)
    assert spark.read.parquet(twice.runs).count() == 2


@pytest.mark.parametrize("stop", ["staging", "staging.staged", "daily_summary.staged",
                                  "top_queries", "device_breakdown.staged"])
def test_restart_after_stop_equals_one_run(spark, scratch, log, stop):
    clean = nightly.MartStore(f"{scratch}/clean")
    nightly.run_nightly(spark, log, clean, RUN_DATE)
    stopped = nightly.MartStore(f"{scratch}/stopped")
    first = nightly.run_nightly(spark, log, stopped, RUN_DATE, stop_after=stop).first()
    assert first["status"] == "failure"
    assert nightly.run_nightly(spark, log, stopped, RUN_DATE).first()["status"] == "success"
    assert _marts(spark, clean) == _marts(spark, stopped)


def test_failed_step_is_logged(spark, scratch):
    target = nightly.MartStore(f"{scratch}/failing")
    broken = LogTables(spark, f"{scratch}/missing-log")
    with pytest.raises(Exception):
        nightly.run_nightly(spark, broken, target, RUN_DATE)
    row = spark.read.parquet(target.runs).first()
    assert row["status"] == "failure" and row["error_message"]


def test_incremental_refresh_equals_full_on_later_days(spark, scratch, log):
    full = nightly.MartStore(f"{scratch}/full")
    nightly.build_staging(spark, log, full)
    nightly.upsert_daily_summary(spark, full, nightly.read_staging(spark, full))
    part = nightly.MartStore(f"{scratch}/part")
    nightly.refresh_daily_summary(spark, log, part, dt.date(2024, 1, 7))
    f = {r["summary_date"]: tuple(r) for r in nightly.read_mart(spark, full.daily_summary, schemas.DAILY_SUMMARY).collect()}
    p = {r["summary_date"]: tuple(r) for r in nightly.read_mart(spark, part.daily_summary, schemas.DAILY_SUMMARY).collect()}
    assert set(p) == {dt.date(2024, 1, 7), dt.date(2024, 1, 8)}
    assert all(p[k] == f[k] for k in p)


def test_run_from_a_start_date_equals_full_run(spark, scratch, log):
    full = nightly.MartStore(f"{scratch}/full-run")
    nightly.run_nightly(spark, log, full, RUN_DATE)
    wanted = _marts(spark, full)
    assert nightly.run_nightly(spark, log, full, RUN_DATE, since=RUN_DATE).first()["status"] == "success"
    assert _marts(spark, full) == wanted


def test_seeding_stopped_while_staging_starts_again(spark, scratch):
    target = nightly.MartStore(f"{scratch}/seeded")
    # What a stop in the middle of the staged write leaves behind.
    spark.range(1).write.parquet(f"{target.daily_summary}/_staging/stopped")
    prior = spark.createDataFrame([(dt.date(2023, 11, 5),)], "summary_date date")
    for field in schemas.DAILY_SUMMARY.fields[1:]:
        prior = prior.withColumn(field.name, F.lit(1).cast(field.dataType))
    for _ in range(2):
        nightly.seed_marts(spark, target, summary_prior=prior)
        assert nightly.read_mart(spark, target.daily_summary, schemas.DAILY_SUMMARY).count() == 1


def test_run_from_a_date_equals_a_whole_run(spark, sf0001, scratch):
    tables, target = LogTables(spark, sf0001), nightly.MartStore(scratch)
    nightly.seed_marts(spark, target, tables.read("summary_prior"), tables.read("top_queries_prior"))
    nightly.run_nightly(spark, tables, target, marts.NIGHTLY_RUN_DATE)
    expected = nightly.mart_rows(spark, target).collect()
    rows = marts.nightly_incremental_run(spark, sf0001).collect()

    def recomputed(found):
        return {tuple(r) for r in found if r.mart == "top_queries" or r.mart_date >= marts.REFRESH_SINCE}
    assert len(set(rows)) == len(rows) and recomputed(rows) == recomputed(expected)
    earlier = {r.summary_date: r.total_queries for r in tables.read("summary_prior").collect() if r.summary_date < marts.REFRESH_SINCE}
    assert {r.mart_date: r.queries for r in rows if r.mart_date < marts.REFRESH_SINCE} == earlier
