"""State of the live jobs that match clicks to queries: kept by Spark's own operators, without Python per query."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from querylens.streaming import live
from querylens.streaming.sources import Changelog
from tests.fixture import frames


def _state_operators(spark, scratch, monkeypatch, job):
    """Run ``job`` over the hand-made log; return the names of the operators that held its state."""
    log, started = frames(spark), []
    for name in ("queries", "click_events"):
        log[name].coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    run_to_end = live.run_to_end
    monkeypatch.setattr(live, "run_to_end", lambda query: (started.append(query), run_to_end(query)))
    job(log, live.LiveStore(f"{scratch}/live"))
    return {operator["operatorName"] for operator in started[0].lastProgress["stateOperators"]}


def test_click_attribution(spark, scratch, monkeypatch):
    operators = _state_operators(spark, scratch, monkeypatch, lambda log, target: live.click_attribution(spark, scratch, target))
    assert operators == {"stateStoreSave"}


def test_daily_summary(spark, scratch, monkeypatch):
    operators = _state_operators(spark, scratch, monkeypatch, lambda log, target: live.daily_summary(
        spark, scratch, log["sessions"], log["users"], target))
    assert operators == {"stateStoreSave"}


def test_live_kpis(spark, scratch, monkeypatch):
    operators = _state_operators(spark, scratch, monkeypatch, lambda log, target: live.live_kpis(spark, scratch, target))
    assert operators == {"stateStoreSave"}


def test_repeats_in_later_batches_change_no_count(spark, scratch):
    log = frames(spark)
    for part in range(2):
        for name in ("queries", "click_events"):
            log[name].coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        kpis = live.live_kpis(spark, scratch, live.LiveStore(f"{scratch}/live"), max_files_per_trigger=1).first()
        times = live.click_attribution(spark, scratch, live.LiveStore(f"{scratch}/live"), max_files_per_trigger=1).collect()
        if part == 0:
            first = kpis, sorted(times)
    assert (kpis, sorted(times)) == first


def test_a_batch_writes_few_files_per_day(spark, scratch):
    """Also where the session of the stream has turned adaptive execution off."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = session.range(0, 1000, 1, 8).select("id", (F.col("id") % 5).alias("day"))
    log = Changelog(f"{scratch}/log", ["id"], ["day"])
    log.write_batch(rows, 0)
    assert len(glob.glob(f"{log.path}/day=*/_batch=0/*.parquet")) == 5
    assert log.latest(spark).count() == 1000
    assert session.conf.get("spark.sql.adaptive.enabled") == "false"
