"""Metrics over shown results: position bias, domains, result types, click models.

The results table is the largest in the log. Impression counts are
aggregated straight from it (partial aggregation, no join), and only the
narrow ``(result_id, attribute)`` projection is joined to the per-result
click roll-up to attribute clicks, so a click never fans out and a large
domain or rank costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querylens.functions import rounded_ratio
from querylens.operators.clicks import click_counts
from querylens.operators.common import distinct_queries


def clicks_by_attribute(results: DataFrame, clicks: DataFrame, *attrs: str) -> DataFrame:
    """Per value of ``attrs``: shown results and the distinct clicks on them.

    Columns: ``attrs``, ``shown``, ``clicks``, ``clicked_results``, ``dwell_sum``,
    ``dwell_n``, ``rank_sum``. Clicks on unknown results are dropped by the
    inner join.
    """
    shown = results.groupBy(*attrs).agg(F.count(F.lit(1)).alias("shown"),
                                        F.sum("rank").alias("rank_sum"))
    per_result = click_counts(clicks, "result_id")
    clicked = (
        per_result.join(results.select("result_id", *attrs), "result_id")
        .groupBy(*attrs)
        .agg(F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("clicked_results"),
             F.sum("dwell_sum").alias("dwell_sum"), F.sum("dwell_n").alias("dwell_n"))
    )
    joined = shown.join(clicked, [shown[a].eqNullSafe(clicked[a]) for a in attrs], "left")
    return joined.select(
        *[shown[a] for a in attrs], "shown", "rank_sum",
        F.coalesce(clicked["clicks"], F.lit(0)).alias("clicks"),
        F.coalesce(clicked["clicked_results"], F.lit(0)).alias("clicked_results"),
        clicked["dwell_sum"], F.coalesce(clicked["dwell_n"], F.lit(0)).alias("dwell_n"))


def position_bias(results: DataFrame, clicks: DataFrame) -> DataFrame:
    """Click-through and mean dwell (seconds) per result rank."""
    agg = clicks_by_attribute(results, clicks, "rank")
    return (
        agg.select(F.col("rank").alias("result_position"),
                   F.col("shown").alias("times_shown"),
                   F.col("clicks").alias("total_clicks"),
                   rounded_ratio(F.col("clicks"), F.col("shown"), 2, 100, 7).alias("ctr_pct"),
                   rounded_ratio(F.col("dwell_sum"), F.col("dwell_n") * 1000, 1, 1, 10)
                   .alias("avg_dwell_secs"))
        .orderBy("result_position")
    )


def dash_position_bias(results: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions, clicks and click-through percentage (1 place) per position."""
    agg = clicks_by_attribute(results, clicks, "rank")
    return (
        agg.select(F.col("rank").alias("position"), "shown", "clicks",
                   rounded_ratio(F.col("clicks"), F.col("shown"), 1, 100, 6).alias("ctr_pct"))
        .orderBy("position")
    )


def domain_ctr(results: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per result domain: impressions, clicks, clicked results, CTR, mean rank and dwell."""
    agg = clicks_by_attribute(results, clicks, "domain")
    return (
        agg.select("domain", F.col("shown").alias("impressions"), "clicks", "clicked_results",
                   rounded_ratio(F.col("clicks"), F.col("shown"), 2, 100, 7).alias("ctr_pct"),
                   (F.col("rank_sum") / F.col("shown")).alias("avg_rank"),
                   F.when(F.col("dwell_n") > 0, F.col("dwell_sum") / F.col("dwell_n"))
                   .alias("avg_dwell_ms"))
        .orderBy(F.desc("impressions"), F.asc_nulls_last("domain"))
    )


def result_type_ctr(results: DataFrame, clicks: DataFrame) -> DataFrame:
    """Click-through per (rank, result type); a NULL type is its own group."""
    agg = clicks_by_attribute(results, clicks, "rank", "result_type")
    return (
        agg.select("rank", "result_type", "shown", "clicks",
                   rounded_ratio(F.col("clicks"), F.col("shown"), 2, 100, 7).alias("ctr_pct"))
        .orderBy("rank", F.asc_nulls_last("result_type"))
    )


def domain_position_lift(results: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per domain and rank, click-through and its ratio to the rank's click-through over all domains."""
    pairs = clicks_by_attribute(results, clicks, "domain", "rank").select("domain", "rank", "shown", "clicks")
    ranks = pairs.groupBy(F.col("rank").alias("of_rank")).agg(F.sum("shown").alias("rank_shown"), F.sum("clicks").alias("rank_clicks"))
    return pairs.join(ranks, pairs["rank"].eqNullSafe(ranks["of_rank"])).select(
        "domain", "rank", "shown", "clicks",
        rounded_ratio(F.col("clicks"), F.col("shown"), 2, 100, 7).alias("ctr_pct"),
        rounded_ratio(F.col("rank_clicks"), F.col("rank_shown"), 2, 100, 7).alias("rank_ctr_pct"),
        F.try_divide(F.col("clicks") / F.col("shown"), F.col("rank_clicks") / F.col("rank_shown")).alias("lift"))


def examination_probability(rank: F.Column, p1: float, decay: float) -> F.Column:
    """Click probability of an impression under the position-decay model."""
    return F.lit(p1) * F.exp(F.lit(-decay) * (rank - 1))


def expected_clicks(results: DataFrame, clicks: DataFrame, queries: DataFrame,
                    p1: float = 0.42, decay: float = 0.4) -> DataFrame:
    """Observed versus model-expected clicks per query text.

    Impressions and their expected clicks are summed per query id first,
    then joined to the de-duplicated queries, so the query join is one row
    per query rather than one per impression.
    """
    per_result = click_counts(clicks, "result_id").select("result_id", "clicks")
    impressions = results.select("result_id", "query_id", "rank")
    per_query = (
        impressions.join(per_result, "result_id", "left")
        .groupBy("query_id")
        .agg(F.count(F.lit(1)).alias("impressions"),
             F.coalesce(F.sum("clicks"), F.lit(0)).alias("observed_clicks"),
             F.sum(examination_probability(F.col("rank"), p1, decay)).alias("expected_clicks"))
    )
    q = distinct_queries(queries, "query_text_normalized")
    return (
        per_query.join(q, "query_id")
        .groupBy("query_text_normalized")
        .agg(F.sum("impressions").alias("impressions"),
             F.sum("observed_clicks").alias("observed_clicks"),
             F.sum("expected_clicks").alias("expected_clicks"))
        .withColumn("click_ratio", F.col("observed_clicks") / F.col("expected_clicks"))
        .orderBy(F.desc("impressions"), F.asc_nulls_last("query_text_normalized"))
    )


def fit_position_decay(results: DataFrame, clicks: DataFrame) -> DataFrame:
    """Fit ``ctr(r) = p1 · exp(-decay · (r - 1))`` by click-weighted least squares.

    Ranks without clicks are skipped (their log is undefined); weighting by
    clicks keeps sparse deep ranks from dominating. One row: ``p1``, ``decay``,
    ``ranks_used``; NULL parameters when fewer than two ranks are used.
    """
    agg = clicks_by_attribute(results, clicks, "rank").where(F.col("clicks") > 0)
    w = F.col("clicks").cast("double")
    t = (F.col("rank") - 1).cast("double")
    y = F.log(F.col("clicks") / F.col("shown"))
    sums = agg.agg(F.sum(w).alias("sw"), F.sum(w * t).alias("swt"), F.sum(w * y).alias("swy"),
                   F.sum(w * t * t).alias("swtt"), F.sum(w * t * y).alias("swty"),
                   F.count(F.lit(1)).alias("ranks_used"))
    denom = F.col("sw") * F.col("swtt") - F.col("swt") * F.col("swt")
    slope = F.try_divide(F.col("sw") * F.col("swty") - F.col("swt") * F.col("swy"), denom)
    intercept = (F.col("swy") - slope * F.col("swt")) / F.col("sw")
    usable = (F.col("ranks_used") >= 2) & (F.abs(denom) > F.lit(1e-12) * F.col("sw") * F.col("sw"))
    return sums.select(F.when(usable, F.exp(intercept)).alias("p1"),
                       F.when(usable, -slope).alias("decay"), "ranks_used")


def relevance_order_eval(queries: DataFrame, results: DataFrame, clicks: DataFrame, decay: float = 0.4) -> DataFrame:
    """Whether sorting results by relevance score would serve users better than the order shown.

    A click counts the more the less likely its place was looked at: exp(``decay`` · (place - 1)).
    A query's gain under an order is the sum of these weights over log2(place + 1). Per query
    category with clicked results: clicked_queries, the mean gain under the order shown and under
    the order by score (missing scores last, ties as shown), and the ratio of the two.
    """
    clicked = clicks.select("result_id").distinct().withColumn("clicked", F.lit(True))
    page = Window.partitionBy("query_id")
    places = (results.select("result_id", "query_id", "rank", "relevance_score").distinct()
              .join(clicked, "result_id", "left")
              .withColumn("any_clicked", F.max("clicked").over(page)).where("any_clicked")
              .withColumn("shown", F.row_number().over(page.orderBy("rank", "result_id")))
              .withColumn("scored", F.row_number().over(page.orderBy(F.desc_nulls_last("relevance_score"), "shown"))))
    weight = F.exp(F.lit(decay) * (F.col("shown") - 1))
    gains = places.where("clicked").groupBy("query_id").agg(
        *(F.sum(weight / F.log2(F.col(place) + 1)).alias(place) for place in ("shown", "scored")))
    return (gains.join(distinct_queries(queries, "query_category"), "query_id").groupBy("query_category")
            .agg(F.count("*").alias("clicked_queries"), F.avg("shown").alias("shown_gain"), F.avg("scored").alias("score_gain"))
            .withColumn("gain_ratio", F.col("score_gain") / F.col("shown_gain")))
