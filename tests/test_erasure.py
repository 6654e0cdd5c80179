"""Erasing users from a stored log, with stops in between."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from querylens.plans import erasure
from querylens.sources import store
from tests.fixture import CLICK_EVENTS, QUERIES, SEARCH_RESULTS, SESSIONS, USERS, ts
from querylens import schemas

CUTOFF = ts("2024-02-01 00:00:00")
# User 2 came back after the cutoff, user 3 did not. A repeat, a query of user 3 in another's
# session and a row without a user are added, all made up for the test.
ROWS = {
    "users": USERS, "sessions": [*SESSIONS, (15, 2, ts("2024-02-01 00:00:00"), None, None, None), (16, None, None, None, None, None)],
    "queries": [*QUERIES, QUERIES[-1], (107, 13, None, "x", "x", QUERIES[0][5], 1, False, None, 1, 1, None),
                (108, 10, 3, "y", "y", QUERIES[0][5], 1, False, None, 1, 1, None), (109, None, None, "z", "z", QUERIES[0][5], 1, False, None, 1, 1, None)],
    "search_results": [*SEARCH_RESULTS, (1071, 107, "u", "d", None, 1, None, None)],
    "click_events": [*CLICK_EVENTS, (7, 107, 1071, 1, CUTOFF, 1, None), (8, 100, 1001, 3, CUTOFF, 1, None), (8, 100, 1001, 3, CUTOFF, 1, None)],
}
ERASED = {"users": {3}, "sessions": {13}, "queries": {106, 107, 108}, "search_results": {1071}, "click_events": {7, 8}}


def stored_log(spark, folder):
    log = erasure.StoredLog(spark, folder, divisions=2)
    for name, rows in ROWS.items():
        log.load(name, spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1))
    return log


def check(log):
    for name, rows in ROWS.items():
        kept = sorted(r[0] for r in rows if r[0] not in ERASED[name])
        assert sorted(r[0] for r in log.read(name).collect()) == kept
        # Not in any other file either.
        key = schemas.TABLES[name].fieldNames()[0]
        files = glob.glob(f"{log.path(name)}/**/*.parquet", recursive=True)
        assert not ERASED[name] & {v for f in files for v in pq.ParquetFile(f).read([key])[key].to_pylist()}


def test_erases_users_and_all_they_did(spark, scratch):
    log = stored_log(spark, scratch)
    report = {r.tbl: (r.rows_before, r.rows_erased, r.rows_kept) for r in erasure.erase_expired(log, CUTOFF).collect()}
    assert report == {"users": (4, 1, 3), "sessions": (7, 1, 6), "queries": (11, 4, 7), "search_results": (16, 1, 15), "click_events": (9, 3, 6)}
    check(log)
    assert {r.rows_erased for r in erasure.erase_expired(log, CUTOFF).collect()} == {0}


@pytest.mark.parametrize("stop", range(5))
@pytest.mark.parametrize("committed", [False, True])
def test_a_stopped_run_is_completed(spark, scratch, monkeypatch, stop, committed):
    log, commit, calls = stored_log(spark, scratch), store._commit, []

    def stopping(*args):
        calls.append(args)
        if len(calls) > stop:
            if committed:
                commit(*args)
            raise InterruptedError("stopped by the test")
        commit(*args)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(store, "_commit", stopping)
        erasure.erase_expired(log, CUTOFF)
    erasure.erase_expired(log, CUTOFF)
    check(log)


def test_whole_rows_are_stored_without_a_shuffle(spark, scratch):
    log = erasure.StoredLog(spark, scratch, divisions=2)
    # Made up for the test: every task has rows of both divisions, and writes them itself.
    rows = [(user, "anonymous", None, None, None, None) for user in range(300)]
    log.load("users", spark.createDataFrame(rows, schemas.TABLES["users"]).repartition(3))
    assert [len(glob.glob(f"{log.path('users')}/division={d}/*.parquet")) for d in range(2)] == [3, 3]
    assert log.read("users").count() == 300
