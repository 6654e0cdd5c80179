"""Click chances of shown results."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from querylens.operators.click_scores import score_result_clicks
from querylens.plans.params import MODEL_CUTOFF
from querylens.sources import LogTables


def test_beats_the_fixed_curve_and_ignores_later_clicks(spark, sf001):
    t = LogTables(spark, sf001)
    scores = score_result_clicks(t.queries, t.search_results, t.click_events, MODEL_CUTOFF)
    rows = scores.collect()
    assert len({r.result_id for r in rows}) == len(rows) > 0
    assert all(0 < r.click_probability < 1 for r in rows)

    def loss(chance):
        return sum(-math.log(chance(r) if r.clicked else 1 - chance(r)) for r in rows if r.rank >= 1)
    assert loss(lambda r: r.click_probability) < loss(lambda r: 0.42 * math.exp(-0.4 * (r.rank - 1)))

    earlier = t.click_events.where(F.col("clicked_at") < F.lit(MODEL_CUTOFF))
    again = score_result_clicks(t.queries, t.search_results, earlier, MODEL_CUTOFF).collect()
    assert {r.result_id: round(r.click_probability, 12) for r in again} == {r.result_id: round(r.click_probability, 12) for r in rows}


def test_without_anything_to_learn_from(spark, sf0001):
    t = LogTables(spark, sf0001)
    late = t.queries.where(F.col("submitted_at") >= F.lit(MODEL_CUTOFF))
    rows = score_result_clicks(late, t.search_results, t.click_events.limit(0), MODEL_CUTOFF).where("rank = 1").collect()
    assert rows and all(abs(r.click_probability - 0.42) < 1e-9 and not r.clicked for r in rows)
