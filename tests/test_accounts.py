"""Accounts at machine pace against counting from every query on."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from querylens import schemas
from querylens.operators.accounts import automated_accounts, without_accounts

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def rows():
    """Made-up searches: some users in bursts, one exactly at the limit, some without an account."""
    rng, rows = random.Random(11), []
    start = dt.datetime(2024, 1, 1, 9, 40, tzinfo=dt.timezone.utc)

    def add(user, at):
        rows.append((len(rows) + 1, rng.randint(1, 4), user, "a", "a", at, 1, False, None, 1, 1, None))

    for user, gap in ((1, 100), (2, 170), (3, 181), (4, 900), (None, 10)):
        at = start
        for _ in range(60):
            at += dt.timedelta(seconds=rng.randint(0, 2 * gap))
            add(user, at)
    for k in range(21):  # The last of user 5's queries comes just in time, that of user 6 just too late.
        add(5, start + (HOUR - dt.timedelta(microseconds=1) if k == 20 else k * dt.timedelta(minutes=1)))
        add(6, start + (HOUR if k == 20 else k * dt.timedelta(minutes=1)))
    return rows


def test_matches_counting(spark, rows):
    want = {}
    for user in {r[2] for r in rows} - {None}:
        own = [r for r in rows if r[2] == user]
        peak = max(sum(a[5] <= b[5] < a[5] + HOUR for b in own) for a in own)
        if peak > 20:
            want[user] = (peak, len(own), len({r[1] for r in own}), round(len(own) / len(rows), 4))
    log = spark.createDataFrame(rows + rows[:50], schemas.QUERIES)
    got = {r[0]: (*r[1:4], float(r[4])) for r in automated_accounts(log).collect()}
    assert got == want and 5 in got and 6 not in got


def test_remaining_log(spark, rows):
    queries = spark.createDataFrame(rows + rows[:50], schemas.QUERIES)
    at = rows[0][5]
    names = schemas.CLICK_EVENTS.fieldNames()
    values = [{"click_id": k, "query_id": q, "result_id": 1, "clicked_at": at} for k, q in enumerate([*(r[0] for r in rows), 10_000])]
    clicks = spark.createDataFrame([tuple(v.get(n) for n in names) for v in values + values[:9]], schemas.CLICK_EVENTS)
    kept, kept_clicks = without_accounts(queries, clicks, spark.createDataFrame([(1,), (5,)], "user_id long"))
    want = [r[0] for r in rows if r[2] not in (1, 5)]
    assert sorted(r.query_id for r in kept.collect()) == want
    assert sorted(r.query_id for r in kept_clicks.collect()) == [*want, 10_000]
    assert kept.columns == queries.columns and kept_clicks.columns == clicks.columns


def test_empty_log(spark):
    assert automated_accounts(spark.createDataFrame([], schemas.QUERIES)).count() == 0
