"""Gains of the two result orders on the hand-made log."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from querylens.operators.results import relevance_order_eval
from tests.fixture import frames


def _gains(t, score):
    scored = t["search_results"].withColumn("relevance_score", score.cast("decimal(5,4)"))
    return {r.query_category: r for r in relevance_order_eval(t["queries"], scored.union(scored), t["click_events"].union(t["click_events"])).collect()}


def test_orders(spark):
    t, rank = frames(spark), F.col("rank")
    # Query 100 has clicks on places 1 to 3, query 101 on 1 and query 103 on 1 and 2.
    weights = [math.exp(0.4 * k) for k in range(3)]

    def mean_gain(place):
        return sum(sum(weights[k] / math.log2(place[k] + 1) for k in range(n)) for n in (3, 1, 2)) / 3

    for score, place, ratio_is_one in ((1 - rank / 10, (1, 2, 3), True), (rank / 10, (3, 2, 1), False),
                                       (F.lit(None), (1, 2, 3), True), (F.when(rank == 3, 0.5), (2, 3, 1), False)):
        got = _gains(t, score)
        assert got.keys() == {"informational"}
        row = got["informational"]
        assert row.clicked_queries == 3 and row.shown_gain == pytest.approx(mean_gain((1, 2, 3)))
        assert row.score_gain == pytest.approx(mean_gain(place))
        assert (row.gain_ratio == pytest.approx(1)) == ratio_is_one
