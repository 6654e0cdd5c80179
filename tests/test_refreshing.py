"""Only the days that new rows touch are written again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from querylens.operators import marts
from querylens.plans.refreshing import DailyResults, LogRows, refresh_days
from querylens.sources import store
from tests.fixture import frames


def _files(target):
    """Every data file with the date of its folder."""
    return {(os.path.basename(folder), name) for folder, _, names in os.walk(target.root)
            for name in names if name.endswith(".parquet") and "_staging" not in folder}


def _assert_whole(spark, target, t):
    staged = marts.stage_query_events(t["queries"], t["sessions"], t["users"], t["click_events"])
    for table, want in ((target.ctr, marts.daily_ctr(t["queries"], t["click_events"])),
                        (target.summary, marts.daily_summary(staged)), (target.devices, marts.device_breakdown(staged))):
        got = spark.read.parquet(table).select(*want.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


@pytest.fixture()
def loads(spark):
    """The hand-made log, of which one late click on an early query and one whole day come second."""
    t = frames(spark)
    late_click = F.col("click_id") == t["click_events"].join(t["queries"].where("to_date(submitted_at) = '2024-01-01'"), "query_id").agg(F.max("click_id")).first()[0]
    new_day = F.to_date("submitted_at") == "2024-01-08"
    return t, LogRows(t["queries"].where(~new_day), t["click_events"].where(~late_click)), LogRows(t["queries"].where(new_day), t["click_events"].where(late_click))


def test_refresh_writes_changed_days_only(spark, scratch, loads):
    t, first, second = loads
    target = DailyResults(f"{scratch}/results")
    refresh_days(spark, target, t["sessions"], t["users"], first)
    before = _files(target)
    days = refresh_days(spark, target, t["sessions"], t["users"], second, known=first)
    assert {str(r.query_date) for r in days.collect()} == {"2024-01-01", "2024-01-08"}
    after = _files(target)
    assert {f for f in before if "2024-01-07" in f[0]} == {f for f in after if "2024-01-07" in f[0]} != set()
    assert not {f for f in before & after if "2024-01-01" in f[0]}
    _assert_whole(spark, target, t)

    # The same rows delivered again are not new.
    assert refresh_days(spark, target, t["sessions"], t["users"], second, known=first.union(second)).count() == 0
    assert _files(target) == after


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_a_stopped_refresh_is_completed_by_the_next(spark, scratch, loads, monkeypatch, writes):
    t, first, second = loads
    target, done = DailyResults(f"{scratch}/results"), []
    refresh_days(spark, target, t["sessions"], t["users"], first)
    replace = store.replace_partitions

    def stopping(*args, **kwargs):
        if len(done) == writes:
            replace(*args, **kwargs, commit=False)
            raise InterruptedError
        done.append(replace(*args, **kwargs))

    monkeypatch.setattr(store, "replace_partitions", stopping)
    with pytest.raises(InterruptedError):
        refresh_days(spark, target, t["sessions"], t["users"], second, known=first)
    monkeypatch.undo()
    refresh_days(spark, target, t["sessions"], t["users"], second, known=first)
    _assert_whole(spark, target, t)
