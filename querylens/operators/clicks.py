"""Click roll-ups shared by most metrics.

Clicks are always rolled up to one row per query (or per result) before they
meet the query log, so joins never fan out over repeated or multiple clicks
and the roll-up reuses the hash partitioning of the de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_clicks_by(clicks: DataFrame, key: str, *cols: str) -> DataFrame:
    """One row per click, hash-partitioned on ``key`` (``query_id`` or ``result_id``).

    Repeated deliveries share their ``click_id`` and every other column, so
    a ``distinct`` over the projection inside a ``key`` partitioning is the
    same as de-duplicating on ``click_id`` and costs a single shuffle.
    """
    wanted = list(dict.fromkeys([key, "click_id", *cols]))
    return clicks.select(*wanted).repartition(key).distinct()


def click_rollup(clicks: DataFrame) -> DataFrame:
    """Per query id: distinct clicks and the mean and maximum of non-NULL dwell."""
    return (
        distinct_clicks_by(clicks, "query_id", "dwell_time_ms")
        .groupBy("query_id")
        .agg(
            F.count(F.lit(1)).alias("click_count"),
            F.avg("dwell_time_ms").alias("avg_dwell_ms"),
            F.max("dwell_time_ms").alias("max_dwell_ms"),
        )
    )


def click_counts(clicks: DataFrame, key: str = "query_id") -> DataFrame:
    """Per ``key``: ``clicks`` (distinct), ``dwell_sum`` and ``dwell_n`` (non-NULL dwell)."""
    return (
        distinct_clicks_by(clicks, key, "dwell_time_ms")
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.sum("dwell_time_ms").alias("dwell_sum"),
            F.count("dwell_time_ms").alias("dwell_n"),
        )
    )


def clicked_query_ids(clicks: DataFrame) -> DataFrame:
    """Query ids with at least one click, with a constant ``clicked`` flag."""
    return clicks.select("query_id").distinct().withColumn("clicked", F.lit(True))
