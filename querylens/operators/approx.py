"""Approximate answers that stay cheap over the whole log.

* distinct users per day: HyperLogLog++ sketches merged per date, with an
  exact recount for dates small enough that a sketch could be off by one;
* latency quantiles: Greenwald-Khanna summaries (``percentile_approx``),
  which return real values within a bounded rank error;
* heavy-hitter texts: texts are counted by a 64-bit hash instead of their
  full string, so the shuffle carries 16 bytes per distinct text and task,
  and only the few heavy hashes are joined back to a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.functions import utc_date
from querylens.operators.common import distinct_queries

# Relative standard deviation of the distinct-count sketch (about 12 KB per date and task).
SKETCH_RSD = 0.01
# Dates whose estimate is at most this are recounted exactly.
EXACT_BELOW = 500
# Rank accuracy of the quantile summaries: rank error at most count / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_unique_users(queries: DataFrame) -> DataFrame:
    """Per date: exact distinct queries and an estimate of distinct searching users."""
    rows = queries.select("query_id", "user_id", utc_date(F.col("submitted_at")).alias("query_date"))
    # In one aggregation with the exact count, Spark would keep a sketch for every single query.
    counts = rows.groupBy("query_date").agg(F.count_distinct("query_id").alias("queries"))
    estimates = rows.groupBy("query_date").agg(F.approx_count_distinct("user_id", SKETCH_RSD).alias("_estimate"))
    per_date = counts.join(estimates, "query_date")
    small = estimates.where(F.col("_estimate") <= EXACT_BELOW).select("query_date")
    exact = (rows.where(F.col("user_id").isNotNull())
             .join(small, "query_date", "left_semi")
             .groupBy("query_date").agg(F.count_distinct("user_id").alias("_exact")))
    return (
        per_date.join(exact, "query_date", "left")
        .select("query_date", "queries",
                F.when(F.col("_estimate") <= EXACT_BELOW, F.coalesce(F.col("_exact"), F.lit(0)))
                .otherwise(F.col("_estimate")).cast("double").alias("approx_unique_users"))
        .orderBy("query_date")
    )


def approx_latency_quantiles(queries: DataFrame) -> DataFrame:
    """Per category: latency count and approximate p50, p95 and p99 (NULL without latencies)."""
    q = distinct_queries(queries, "query_category", "response_time_ms")
    p = F.percentile_approx("response_time_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        q.groupBy("query_category")
        .agg(F.count("response_time_ms").alias("latencies"), p.alias("_p"))
        .select("query_category", "latencies", F.col("_p")[0].cast("double").alias("p50_ms"),
                F.col("_p")[1].cast("double").alias("p95_ms"),
                F.col("_p")[2].cast("double").alias("p99_ms"))
        .orderBy(F.asc_nulls_last("query_category"))
    )


def approx_top_texts(queries: DataFrame, support: float = 0.01) -> DataFrame:
    """Texts searched at least ``support`` of all distinct queries, with their counts.

    Counts are grouped on a 64-bit hash of the text; at most ``1 / support``
    hashes reach the support, so the join back to their text broadcasts a
    bounded set. Hash collisions can only merge counts, with probability
    about ``texts² / 2^65``.
    """
    q = distinct_queries(queries, "query_text_normalized")
    hashed = q.where(F.col("query_text_normalized").isNotNull()).select(
        F.xxhash64("query_text_normalized").alias("_h"), "query_text_normalized")
    counts = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("approx_count"))
    total = q.select(F.count(F.lit(1))).scalar()
    heavy = counts.where(F.col("approx_count") >= F.lit(support) * total)
    texts = (hashed.join(F.broadcast(heavy.select("_h")), "_h", "left_semi")
             .groupBy("_h").agg(F.min("query_text_normalized").alias("query_text_normalized")))
    return (
        heavy.join(texts, "_h")
        .select("query_text_normalized", F.col("approx_count").cast("double"))
        .orderBy(F.desc("approx_count"))
    )
