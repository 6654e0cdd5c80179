"""Rewrites of searches without results on hand-made chains."""

from __future__ import annotations

from querylens import schemas
from querylens.operators.rewrites import zero_result_rewrites
from tests.fixture import ts


def _queries(spark, rows):
    """Rows of (id, parent, text, minute, result count); all made up for the test."""
    return spark.createDataFrame(
        [(i, 1, 7, text, text, ts(f"2024-01-01 00:{minute:02d}:00"), 1, False, parent, count, 10, None)
         for i, parent, text, minute, count in rows], schemas.QUERIES)


def _clicks(spark, ids):
    return spark.createDataFrame([(i, i, i, None, ts("2024-01-02 00:00:00"), None, None) for i in ids], schemas.CLICK_EVENTS)


def _rewrites(spark, rows, clicked):
    found = zero_result_rewrites(_queries(spark, rows), _clicks(spark, clicked)).collect()
    return {(r.zero_text, r.rewrite_text): (r.recovered, r.users, float(r.recovered_share)) for r in found}


def test_nearest_refinement_wins_then_the_earlier_one(spark):
    rows = [(1, None, "a", 0, 0), (2, 1, "b", 9, 3), (3, 1, "c", 5, 3), (4, 1, "d", 5, 3), (5, 4, "e", 1, 3), (6, None, "a", 0, 0)]
    assert _rewrites(spark, rows, [2, 3, 4, 5]) == {("a", "c"): (1, 1, 0.5)}
    assert _rewrites(spark, rows, [5]) == {("a", "e"): (1, 1, 0.5)}


def test_own_text_is_no_rewrite_at_any_distance(spark):
    rows = [(1, None, "a", 0, 0)] + [(k, k - 1, "a", k, 2) for k in range(2, 9)] + [(9, 8, "b", 9, 0), (10, 9, "c", 10, 1)]
    assert _rewrites(spark, rows, range(1, 9)) == {}
    assert _rewrites(spark, rows, range(1, 11)) == {("a", "b"): (1, 1, 1.0), ("b", "c"): (1, 1, 1.0)}


def test_cycles_and_missing_parents(spark):
    rows = [(1, 3, "a", 0, 0), (2, 1, "b", 1, 0), (3, 2, "c", 2, 1), (4, 99, "d", 3, 0), (5, 4, None, 4, 1), (6, 5, "e", 5, 1), (7, 7, "f", 6, 0)]
    assert _rewrites(spark, rows, [3, 5, 6, 7]) == {("a", "c"): (1, 1, 1.0), ("b", "c"): (1, 1, 1.0), ("d", "e"): (1, 1, 1.0)}
