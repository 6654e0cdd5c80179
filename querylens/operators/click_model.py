"""Position-based click model fitted by expectation-maximisation.

A result shown at rank ``r`` for text ``q`` from domain ``d`` is clicked
when it is examined (probability ``θ_r``, position bias) and attractive
(probability ``α_qd``, result appeal): ``P(click) = θ_r · α_qd``.

Impressions are first reduced to sufficient statistics, one row per
(rank, text, domain) with ``n`` impressions and ``c`` clicked ones. Each EM
round is then two grouped sums over that table:

    examined   = c + (n - c) · θ(1 - α) / (1 - θα)
    attractive = c + (n - c) · α(1 - θ) / (1 - θα)
    θ_r  ← Σ examined / Σ n      over the rank's rows
    α_qd ← Σ attractive / Σ n    over the (text, domain) rows

Items with the same counts at the same ranks have the same α in every round. So the rounds
run over the distinct sets of counts ("profiles"), numbered and weighted by how many items
share them, and texts and domains are stored once, not in every round. The counts are
hash-partitioned on the profile once, so the α join and the α sums of every round reuse that
partitioning; θ has one row per rank and is broadcast after a size check. Each round's θ and
α are written to the checkpoint folder and read back, which cuts lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.operators.clicks import distinct_clicks_by
from querylens.operators.common import distinct_queries, materialize, row_count_at_most
from querylens.session import checkpoint_root

ITEM = ["query_text_normalized", "domain"]
# Ranks are broadcast only below this count; beyond it they are joined by shuffle.
MAX_BROADCAST_RANKS = 100_000


def impression_stats(results: DataFrame, clicks: DataFrame, queries: DataFrame) -> DataFrame:
    """Per (rank, text, domain): impressions ``n`` and clicked impressions ``c``."""
    clicked = (distinct_clicks_by(clicks, "result_id").select("result_id").distinct()
               .withColumn("_clicked", F.lit(1)))
    shown = results.select("result_id", "query_id", "rank", "domain").join(clicked, "result_id", "left")
    texts = distinct_queries(queries, "query_text_normalized")
    per_query_item = (shown.groupBy("query_id", "rank", "domain")
                      .agg(F.count(F.lit(1)).alias("n"),
                           F.coalesce(F.sum("_clicked"), F.lit(0)).alias("c")))
    return (per_query_item.join(texts, "query_id")
            .groupBy("rank", *ITEM).agg(F.sum("n").alias("n"), F.sum("c").alias("c")))


def fit_position_model(stats: DataFrame, rounds: int = 30, init: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Run ``rounds`` EM rounds over impression statistics.

    Returns ``(examination, attractiveness)``: ``rank, impressions, clicks,
    probability`` and ``query_text_normalized, domain, impressions, clicks,
    probability``.
    """
    checkpoint_root(stats.sparkSession)
    shown = F.array_sort(F.collect_list(F.struct("rank", "n", "c")))
    items = materialize(stats.groupBy(*ITEM).agg(F.sum("n").alias("impressions"), F.sum("c").alias("clicks"),
                                                 shown.alias("shown")), "click-model")
    profiles = materialize(items.groupBy("shown").agg(F.count(F.lit(1)).alias("items"))
                           .withColumn("profile", F.monotonically_increasing_id()), "click-model")
    data = profiles.select("profile", "items", F.inline("shown")).repartition("profile").checkpoint()
    theta = materialize(data.groupBy("rank").agg(F.sum(F.col("n") * F.col("items")).alias("impressions"),
                                                 F.sum(F.col("c") * F.col("items")).alias("clicks"))
                        .withColumn("theta", F.lit(init)), "click-model")
    alpha = materialize(profiles.select("profile", F.lit(init).alias("alpha")), "click-model")
    # The set of ranks is fixed across rounds, so its size is checked once.
    small_ranks = row_count_at_most(theta, MAX_BROADCAST_RANKS)
    for _ in range(rounds):
        t = theta.select("rank", "theta")
        t = F.broadcast(t) if small_ranks else t
        joined = data.join(alpha, "profile").join(t, "rank")
        th, al = F.col("theta"), F.col("alpha")
        unclicked = F.col("n") - F.col("c")
        denom = F.lit(1.0) - th * al
        examined = F.col("c") + unclicked * F.when(denom > 0, th * (1 - al) / denom).otherwise(0.0)
        attractive = F.col("c") + unclicked * F.when(denom > 0, al * (1 - th) / denom).otherwise(0.0)
        step = joined.select("rank", "profile", "items", "n", examined.alias("_ex"), attractive.alias("_at"))
        new_theta = step.groupBy("rank").agg(
            (F.sum(F.col("_ex") * F.col("items")) / F.sum(F.col("n") * F.col("items"))).alias("theta"))
        new_alpha = step.groupBy("profile").agg((F.sum("_at") / F.sum("n")).alias("alpha"))
        theta = materialize(theta.drop("theta").join(new_theta, "rank"), "click-model")
        alpha = materialize(new_alpha, "click-model")
    examination = theta.select("rank", "impressions", "clicks", F.col("theta").alias("probability"))
    fitted = profiles.join(alpha, "profile").select("shown", F.col("alpha").alias("probability"))
    attractiveness = items.join(fitted, "shown").select(*ITEM, "impressions", "clicks", "probability")
    return examination, attractiveness


def position_click_model(results: DataFrame, clicks: DataFrame, queries: DataFrame,
                         rounds: int = 30) -> DataFrame:
    """Per-rank examination and per (text, domain) attractiveness in one table.

    ``model_part`` is ``examination`` (``rank`` set) or ``attractiveness``
    (text and domain set).
    """
    examination, attractiveness = fit_position_model(
        impression_stats(results, clicks, queries), rounds)
    exam_rows = examination.select(
        F.lit("examination").alias("model_part"), F.col("rank").cast("int").alias("rank"),
        F.lit(None).cast("string").alias("query_text_normalized"),
        F.lit(None).cast("string").alias("domain"),
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"), "probability")
    item_rows = attractiveness.select(
        F.lit("attractiveness").alias("model_part"), F.lit(None).cast("int").alias("rank"),
        *ITEM, F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"), "probability")
    return exam_rows.unionByName(item_rows)
