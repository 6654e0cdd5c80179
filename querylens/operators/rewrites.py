"""Rewrites of searches that found nothing: the refinement that then earned a click.

A search is refined by others, those by others again, and so on. To find the nearest clicked
refinement of every search without walking one step per job, each round doubles the distance
looked at: a query passes what it knows to the ancestor its pointer names, and its pointer
moves on to that ancestor's own. Two texts per query are enough to carry along, since a
search rules out only one, its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.functions import rounded_ratio
from querylens.operators.clicks import clicked_query_ids
from querylens.operators.common import distinct_queries, materialize, materialize_counted, top_k_per_group

_NEAREST = ["steps", "submitted_at", "found_id"]


def _two_nearest(candidates: DataFrame) -> DataFrame:
    """Per query, the nearest refinement and the nearest one with another text."""
    per_text = (candidates.groupBy("query_id", "text")
                .agg(F.min(F.struct(*_NEAREST, "moved")).alias("best")).select("query_id", "text", "best.*"))
    return top_k_per_group(per_text, ["query_id"], [F.asc(c) for c in _NEAREST], 2, salt_col="text").drop("position")


def nearest_clicked_texts(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per query, the up to two nearest texts among itself and its direct and indirect refinements with a click.

    Columns ``query_id``, ``text``, ``steps`` (0 for the query itself), ``submitted_at`` and
    ``found_id``. Ties go to the earlier, then the smaller id. Parent links may branch, lead
    out of the log or form cycles.
    """
    q = distinct_queries(queries, "parent_query_id", "query_text_normalized", "submitted_at")
    own = (q.where(F.col("query_text_normalized").isNotNull()).join(clicked_query_ids(clicks), "query_id", "left_semi")
           .select("query_id", F.col("query_text_normalized").alias("text"), F.lit(0).alias("steps"), "submitted_at",
                   F.col("query_id").alias("found_id"), F.lit(False).alias("moved")))
    found = materialize(own, "rewrites")
    pointers = materialize(q.where(F.col("parent_query_id").isNotNull())
                           .select("query_id", F.col("parent_query_id").alias("ancestor")), "rewrites")
    distance = 1
    while True:
        passed_on = (found.join(pointers, "query_id")
                     .select(F.col("ancestor").alias("query_id"), "text", (F.col("steps") + distance).alias("steps"),
                             "submitted_at", "found_id", F.lit(True).alias("moved")))
        # What a query knew before is nearer than anything that reaches it now. So if nothing
        # new stays in any query, nothing will in later rounds, on cycles either.
        found, _, news = materialize_counted(
            _two_nearest(found.withColumn("moved", F.lit(False)).unionByName(passed_on)), "moved", "rewrites")
        if not news:
            return found.drop("moved")
        onward = pointers.select(F.col("query_id").alias("ancestor"), F.col("ancestor").alias("next"))
        pointers = materialize(pointers.join(onward, "ancestor").select("query_id", F.col("next").alias("ancestor")), "rewrites")
        distance *= 2


def zero_result_rewrites(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per text that found nothing and the refined text that then earned a click, how often that happened.

    A search counts for the nearest clicked refinement whose text differs from its own.
    ``recovered_share`` is the share of all searches without results for that text.
    """
    failed = (distinct_queries(queries.where((F.col("result_count") == 0) & F.col("query_text_normalized").isNotNull()),
                               "query_text_normalized", "user_id")
              .withColumnRenamed("query_text_normalized", "zero_text"))
    nearest = (failed.join(nearest_clicked_texts(queries, clicks), "query_id").where(F.col("text") != F.col("zero_text"))
               .groupBy("query_id", "zero_text", "user_id").agg(F.min(F.struct(*_NEAREST, "text")).alias("best")))
    rewrites = (nearest.groupBy("zero_text", F.col("best.text").alias("rewrite_text"))
                .agg(F.count(F.lit(1)).alias("recovered"), F.count_distinct("user_id").alias("users")))
    searches = failed.groupBy("zero_text").agg(F.count(F.lit(1)).alias("searches"))
    return (rewrites.join(searches, "zero_text")
            .select("zero_text", "rewrite_text", "recovered", "users",
                    rounded_ratio(F.col("recovered"), F.col("searches"), 4, 1, 5).alias("recovered_share")))
