"""The dashboard's datasets: small, display-ready aggregates with fixed rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.functions import rounded_ratio
from querylens.operators.behaviour import dash_dwell, daily_zero_counts
from querylens.operators.clicks import click_rollup
from querylens.operators.common import distinct_queries, with_click_counts
from querylens.operators.results import dash_position_bias

__all__ = [
    "dash_top_queries", "dash_daily", "dash_position_bias", "dash_dwell",
    "dash_session_depth", "dash_devices", "dash_kpis", "dash_kpis_corrected",
]


def dash_top_queries(queries: DataFrame, clicks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most searched (text, category) pairs with clicks per hundred searches."""
    q = with_click_counts(distinct_queries(queries, "query_text_normalized", "query_category"),
                          click_rollup(clicks))
    per_pair = q.groupBy("query_text_normalized", "query_category").agg(
        F.count(F.lit(1)).alias("searches"), F.sum("click_count").alias("_clicks"))
    order = [F.desc("searches"), F.asc_nulls_last("query_text_normalized"),
             F.asc_nulls_last("query_category")]
    return (
        per_pair.orderBy(*order).limit(k)
        .select("query_text_normalized", "searches",
                rounded_ratio(F.col("_clicks"), F.col("searches"), 1, 100, 7).alias("ctr_pct"),
                "query_category")
        .orderBy(*order)
    )


def dash_daily(queries: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Daily volume and zero-result percentage since ``as_of - days``, oldest first."""
    recent = queries.where(F.col("submitted_at") >= F.lit(as_of - dt.timedelta(days=days)))
    return (
        daily_zero_counts(recent)
        .select(F.col("query_date").alias("day"), F.col("total_queries").alias("queries"),
                rounded_ratio(F.col("zero_result_queries"), F.col("total_queries"), 1, 100, 4)
                .alias("zero_pct"))
        .orderBy("day")
    )


def dash_session_depth(queries: DataFrame) -> DataFrame:
    """Histogram of sessions by their highest query position.

    The maximum is unaffected by repeated rows, so no de-duplication shuffle
    is needed: positions are reduced per session with partial aggregation.
    """
    deepest = queries.groupBy("session_id").agg(F.max("query_position").alias("depth"))
    return deepest.groupBy("depth").agg(F.count(F.lit(1)).alias("sessions")).orderBy("depth")


def dash_devices(queries: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct queries per device type of the searching user.

    Queries are counted per user before the join, so the join sees one row
    per user and heavy accounts do not skew it.
    """
    q = distinct_queries(queries.where(F.col("user_id").isNotNull()), "user_id")
    per_user = q.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_user.join(users.select("user_id", "device_type"), "user_id")
        .groupBy("device_type").agg(F.sum("n").alias("queries"))
    )


def _kpi_inputs(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    return with_click_counts(distinct_queries(queries, "result_count"), click_rollup(clicks))


def dash_kpis(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """The headline row counted over query-to-click join rows.

    A query with n clicks stands for n join rows (one if unclicked); the
    counts are derived from per-query click counts instead of materializing
    the join.
    """
    f = _kpi_inputs(queries, clicks)
    rows = F.greatest(F.col("click_count"), F.lit(1))
    has_results = F.col("result_count") > 0
    agg = f.agg(
        F.sum(rows).alias("join_rows"),
        F.count(F.lit(1)).alias("queries"),
        F.sum("click_count").alias("clicks"),
        F.sum(F.when(F.col("result_count") == 0, rows).otherwise(0)).alias("zero_rows"),
        F.count_if(has_results & (F.col("click_count") == 0)).alias("abandoned_rows"),
        F.sum(F.when(has_results, rows).otherwise(0)).alias("result_rows"))
    return agg.select(
        F.coalesce(F.col("join_rows"), F.lit(0)).alias("total_queries"),
        rounded_ratio(F.col("clicks"), F.col("queries"), 1, 100, 7).alias("overall_ctr"),
        rounded_ratio(F.col("zero_rows"), F.col("join_rows"), 1, 100, 4).alias("zero_result_rate"),
        rounded_ratio(F.col("abandoned_rows"), F.col("result_rows"), 1, 100, 4)
        .alias("abandonment_rate"))


def dash_kpis_corrected(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """The headline row with every figure counted once per query."""
    f = _kpi_inputs(queries, clicks)
    has_results = F.col("result_count") > 0
    agg = f.agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_if(F.col("click_count") > 0).alias("clicked"),
        F.count_if(F.col("result_count") == 0).alias("zero"),
        F.count_if(has_results & (F.col("click_count") == 0)).alias("abandoned"),
        F.count_if(has_results).alias("with_results"))
    return agg.select(
        F.col("queries").alias("total_queries"),
        rounded_ratio(F.col("clicked"), F.col("queries"), 1, 100, 4).alias("overall_ctr"),
        rounded_ratio(F.col("zero"), F.col("queries"), 1, 100, 4).alias("zero_result_rate"),
        rounded_ratio(F.col("abandoned"), F.col("with_results"), 1, 100, 4)
        .alias("abandonment_rate"))


