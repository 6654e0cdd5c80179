"""Staging and mart computations (pure DataFrame operators, no storage).

Staging is one wide row per query, joined once to its session, user and
click roll-up; the marts are aggregates of it. Rates are fractions with 4
places, latencies have 2, all rounded half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querylens.functions import month_start, rounded_ratio, utc_date, week_start
from querylens.operators.clicks import click_rollup
from querylens.operators.common import distinct_queries, top_k_per_group

QUERY_COLUMNS = ["query_id", "session_id", "user_id", "query_text_normalized", "submitted_at",
                 "result_count", "response_time_ms", "is_reformulation", "query_category",
                 "query_position"]

STAGING_COLUMNS = [
    "query_id", "session_id", "user_id", "query_text_normalized", "submitted_at", "query_date",
    "query_week", "query_month", "result_count", "response_time_ms", "is_reformulation",
    "query_category", "query_position", "country_code", "device_type", "user_type", "platform",
    "session_source", "click_count", "avg_dwell_ms", "max_dwell_ms", "is_zero_result",
    "is_abandoned",
]


def stage_query_events(queries: DataFrame, sessions: DataFrame, users: DataFrame,
                       clicks: DataFrame) -> DataFrame:
    """One enriched row per query that matches a session and a user.

    The wide query rows (texts can run to thousands of characters) are
    shuffled once, by query id, for de-duplication; the click roll-up shares
    that partitioning. Only a narrow ``(query_id, session_id, user_id)``
    projection travels through the session and user joins, which grow with
    the log and are shuffled (or broadcast when the optimizer measures them
    small). Adaptive execution splits the partition of a heavy account, as
    the rows are dealt out anew right after the join.
    Repeated deliveries are removed from the enriched keys inside the
    query-id partitioning that the join back to the wide rows needs anyway.
    """
    q = distinct_queries(queries, *QUERY_COLUMNS[1:])
    s = sessions.select("session_id", "platform", "session_source")
    u = users.select("user_id", "country_code", "device_type", "user_type")
    with_session = queries.select("query_id", "session_id", "user_id").join(s, "session_id")
    attributes = (with_session.join(u, "user_id")
                  .drop("session_id", "user_id")
                  .repartition("query_id").distinct())
    joined = q.join(click_rollup(clicks), "query_id", "left").join(attributes, "query_id")
    day = utc_date(F.col("submitted_at"))
    click_count = F.coalesce(F.col("click_count"), F.lit(0)).cast("bigint")
    return (
        joined
        .withColumn("query_date", day)
        .withColumn("query_week", week_start(day))
        .withColumn("query_month", month_start(day))
        .withColumn("click_count", click_count)
        .withColumn("is_zero_result", F.coalesce(F.col("result_count") == 0, F.lit(False)))
        .withColumn("is_abandoned",
                    F.coalesce((F.col("result_count") > 0) & (F.col("click_count") == 0), F.lit(False)))
        .select(*STAGING_COLUMNS)
    )


def daily_summary(stg: DataFrame) -> DataFrame:
    """Per query date: volume, distinct users and sessions, outcome counts and rates, latency."""
    rt = F.col("response_time_ms")
    per_day = stg.groupBy(F.col("query_date").alias("summary_date")).agg(
        F.count(F.lit(1)).alias("total_queries"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
        F.count_if("is_zero_result").alias("zero_result_queries"),
        F.count_if("is_abandoned").alias("abandoned_queries"),
        F.sum("click_count").alias("total_clicks"),
        F.count_if(F.col("click_count") > 0).alias("_clicked"),
        F.count_if(F.col("is_reformulation")).alias("reformulation_queries"),
        F.sum(rt).alias("_rt_sum"), F.count(rt).alias("_rt_n"),
        F.percentile(rt, 0.95).alias("_p95"))
    total = F.col("total_queries")
    return per_day.select(
        "summary_date", "total_queries", "unique_users", "unique_sessions",
        "zero_result_queries",
        rounded_ratio(F.col("zero_result_queries"), total, 4, 1, 5).alias("zero_result_rate"),
        "abandoned_queries",
        rounded_ratio(F.col("abandoned_queries"), total, 4, 1, 5).alias("abandonment_rate"),
        F.col("total_clicks").cast("bigint").alias("total_clicks"),
        rounded_ratio(F.col("_clicked"), total, 4, 1, 5).alias("overall_ctr"),
        rounded_ratio(F.col("_rt_sum"), F.col("_rt_n"), 2, 1, 8).alias("avg_response_time_ms"),
        F.round(F.col("_p95").cast("decimal(20,6)"), 2).cast("decimal(8,2)")
        .alias("p95_response_time_ms"),
        "reformulation_queries",
        rounded_ratio(F.col("reformulation_queries"), total, 4, 1, 5).alias("reformulation_rate"))


# Per-query mean dwell is carried with this many decimal places before the
# mean of means is rounded, so the final rounding sees an exact sum.
_DWELL_SCALE = 12


def top_queries_window(stg: DataFrame, window_start: dt.date, window_end: dt.date,
                       k: int = 1000, upper_bound: bool = False) -> DataFrame:
    """The ``k`` busiest texts of the window starting on ``window_start``.

    Without ``upper_bound`` every row from ``window_start`` on counts (the
    nightly behaviour); with it, only rows up to ``window_end`` do, so later
    data cannot leak into a past window. ``rank`` is 1 + the number of texts
    with a larger volume; cutting at k first leaves ranks unchanged, because
    every text that outranks a kept text is kept too.
    """
    rows = stg.where(F.col("query_date") >= F.lit(window_start))
    if upper_bound:
        rows = rows.where(F.col("query_date") <= F.lit(window_end))
    dwell = F.col("avg_dwell_ms").cast(f"decimal(38,{_DWELL_SCALE})")
    per_text = rows.groupBy("query_text_normalized").agg(
        F.count(F.lit(1)).alias("search_volume"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_if(F.col("click_count") > 0).alias("_clicked"),
        F.sum(dwell).alias("_dwell_sum"), F.count(dwell).alias("_dwell_n"),
        F.count_if("is_zero_result").alias("zero_result_count"))
    order = [F.desc("search_volume"), F.asc_nulls_last("query_text_normalized")]
    top = (per_text.orderBy(*order).limit(k)
           .withColumn("rank", F.rank().over(Window.orderBy(F.desc("search_volume"))))
           .withColumn("window_start", F.lit(window_start))
           .withColumn("window_end", F.lit(window_end)))
    return _top_columns(top)


def top_queries_backfill_windows(stg: DataFrame, first: dt.date, last: dt.date, days: int = 7,
                                 k: int = 1000) -> DataFrame:
    """Top-``k`` texts of every window ``[D - days, D]`` for run dates D in ``[first, last]``.

    All windows come from one pass: staging is first reduced to one row per
    (date, text, user), each such row is copied into the ``days + 1`` windows
    that contain its date, and texts are ranked per window with an exact
    salted top-k. Windows are independent, so the result does not depend on
    the order of run dates.
    """
    rows = stg.where(F.col("query_date").between(F.lit(first - dt.timedelta(days=days)),
                                                 F.lit(last)))
    dwell = F.col("avg_dwell_ms").cast(f"decimal(38,{_DWELL_SCALE})")
    per_user = rows.groupBy("query_date", "query_text_normalized", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("click_count") > 0).alias("clicked"),
        F.sum(dwell).alias("dwell_sum"), F.count(dwell).alias("dwell_n"),
        F.count_if("is_zero_result").alias("zero"))
    windows = (per_user
               .withColumn("window_end", F.explode(F.sequence(
                   F.col("query_date"), F.date_add(F.col("query_date"), days))))
               .where(F.col("window_end").between(F.lit(first), F.lit(last)))
               .withColumn("window_start", F.date_sub(F.col("window_end"), days)))
    per_text = windows.groupBy("window_start", "window_end", "query_text_normalized").agg(
        F.sum("n").alias("search_volume"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum("clicked").alias("_clicked"),
        F.sum("dwell_sum").alias("_dwell_sum"), F.sum("dwell_n").alias("_dwell_n"),
        F.sum("zero").alias("zero_result_count"))
    order = [F.desc("search_volume"), F.asc_nulls_last("query_text_normalized")]
    top = top_k_per_group(per_text, ["window_start"], order, k, position_col="_pos",
                          salt_col="query_text_normalized")
    ranked = top.withColumn("rank", F.rank().over(
        Window.partitionBy("window_start").orderBy(F.desc("search_volume"))))
    return _top_columns(ranked)


def _top_columns(top: DataFrame) -> DataFrame:
    unit = F.lit(10 ** _DWELL_SCALE).cast("decimal(38,0)")
    return top.select(
        "query_text_normalized", "window_start", "window_end",
        F.col("search_volume").cast("bigint").alias("search_volume"),
        F.col("unique_users").cast("bigint").alias("unique_users"),
        rounded_ratio(F.col("_clicked"), F.col("search_volume"), 4, 1, 5).alias("ctr"),
        rounded_ratio(F.col("_dwell_sum") * unit, F.col("_dwell_n").cast("decimal(38,0)") * unit,
                      2, 1, 10)
        .alias("avg_dwell_ms"),
        F.col("zero_result_count").cast("bigint").alias("zero_result_count"),
        F.col("rank").cast("int").alias("rank"))


def device_breakdown(stg: DataFrame) -> DataFrame:
    """Per day, device and platform (NULL as 'unknown'): volume, click share, zero-result rate."""
    per_key = stg.groupBy(
        F.col("query_date").alias("summary_date"),
        F.coalesce(F.col("device_type"), F.lit("unknown")).alias("device_type"),
        F.coalesce(F.col("platform"), F.lit("unknown")).alias("platform"),
    ).agg(F.count(F.lit(1)).alias("query_count"),
          F.count_if(F.col("click_count") > 0).alias("_clicked"),
          F.count_if("is_zero_result").alias("_zero"))
    return per_key.select(
        "summary_date", "device_type", "platform", "query_count",
        rounded_ratio(F.col("_clicked"), F.col("query_count"), 4, 1, 5).alias("ctr"),
        rounded_ratio(F.col("_zero"), F.col("query_count"), 4, 1, 5).alias("zero_result_rate"))


def daily_ctr(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per day and text, over queries with results: total, clicked and their ratio."""
    q = distinct_queries(queries.where(F.col("result_count") > 0),
                         "submitted_at", "query_text_normalized")
    clicked = clicks.select("query_id").distinct().withColumn("_c", F.lit(True))
    return (
        q.join(clicked, "query_id", "left")
        .groupBy(utc_date(F.col("submitted_at")).alias("query_date"), "query_text_normalized")
        .agg(F.count(F.lit(1)).alias("total_queries"), F.count("_c").alias("clicked_queries"))
        .withColumn("ctr", rounded_ratio(F.col("clicked_queries"), F.col("total_queries"), 4, 1, 5))
    )


def monthly_summary(stg: DataFrame) -> DataFrame:
    """Per month of staging: volume, distinct users and sessions, clicks, reformulation rate."""
    return (
        stg.groupBy("query_month")
        .agg(F.count(F.lit(1)).alias("total_queries"),
             F.count_distinct("user_id").alias("unique_users"),
             F.count_distinct("session_id").alias("unique_sessions"),
             F.sum("click_count").cast("bigint").alias("total_clicks"),
             F.count_if("is_zero_result").alias("zero_result_queries"),
             F.count_if(F.col("is_reformulation")).alias("_ref"))
        .withColumn("reformulation_rate",
                    rounded_ratio(F.col("_ref"), F.col("total_queries"), 4, 1, 5))
        .drop("_ref")
        .orderBy("query_month")
    )
