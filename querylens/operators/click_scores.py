"""How likely a shown result is to be clicked, learnt from earlier searches.

The click rate of the result's rank is multiplied by how much more, or less, than their
ranks suggest the results of its domain and those for its text were clicked. Each of these
is drawn towards what is known without it, the more so the less was seen: ranks towards
the position-decay curve, domains and texts towards 1. So a rank, domain or text that was
never seen simply adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.operators.common import distinct_queries, materialize
from querylens.operators.results import examination_probability

# How many shown results (for ranks) or expected clicks (for domains and texts) the
# assumption made without data weighs.
RANK_WEIGHT, LIFT_WEIGHT = 100.0, 20.0
LEAST_CHANCE = 1e-4


def _chance(expected: Column) -> Column:
    return F.least(F.greatest(expected, F.lit(LEAST_CHANCE)), F.lit(1 - LEAST_CHANCE))


def _with_lift(shown: DataFrame, key: str) -> DataFrame:
    """Multiply ``expected`` by how the clicks on results with the same ``key`` compare to those expected."""
    lift = (shown.where("learn AND " + key + " IS NOT NULL").groupBy(key)
            .agg(((F.count_if("clicked_in_time") + LIFT_WEIGHT) / (F.sum("expected") + LIFT_WEIGHT)).alias("lift")))
    return (shown.join(lift, key, "left")
            .withColumn("expected", _chance(F.col("expected") * F.coalesce("lift", F.lit(1.0)))).drop("lift"))


def score_result_clicks(queries: DataFrame, results: DataFrame, clicks: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Chance of a click on every result of the searches from ``cutoff`` on, and whether one came.

    Learns from results of earlier searches and from clicks made before ``cutoff``; later
    clicks change no score. Results of unknown queries are left out.
    """
    # Read once for learning and once for scoring, so the two large joins are stored.
    at = F.lit(cutoff)
    q = distinct_queries(queries, "query_text_normalized", "submitted_at").select(
        "query_id", F.col("query_text_normalized").alias("text"), (F.col("submitted_at") < at).alias("learn"))
    clicked = clicks.groupBy("result_id").agg(F.min("clicked_at").alias("first_click"))
    shown = materialize(
        results.select("result_id", "query_id", "rank", "domain").distinct().join(q, "query_id").join(clicked, "result_id", "left")
        .select("result_id", "query_id", "rank", "domain", "text", "learn", F.col("first_click").isNotNull().alias("clicked"),
                F.coalesce(F.col("first_click") < at, F.lit(False)).alias("clicked_in_time")), "shown-results")
    curve = examination_probability(F.greatest(F.coalesce("rank", F.lit(1)), F.lit(1)), 0.42, 0.4)
    ranks = (shown.where("learn").groupBy("rank")
             .agg(F.count_if("clicked_in_time").alias("rank_clicks"), F.count(F.lit(1)).alias("rank_shown")))
    scored = (shown.join(ranks, "rank", "left")
              .withColumn("expected", _chance((F.coalesce("rank_clicks", F.lit(0)) + RANK_WEIGHT * curve)
                                              / (F.coalesce("rank_shown", F.lit(0)) + RANK_WEIGHT)))
              .drop("rank_clicks", "rank_shown"))
    for key in ("domain", "text"):
        scored = _with_lift(scored, key)
    return scored.where("NOT learn").select("result_id", "query_id", "rank", "clicked", F.col("expected").alias("click_probability"))
