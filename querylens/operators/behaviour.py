"""Search behaviour metrics: click-through, zero results, sessions, top texts.

Every operator takes the raw tables (repeated deliveries included) and
returns a DataFrame. Percentages and rates are exact decimals rounded half
away from zero (see :mod:`querylens.functions.exact`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querylens.functions import rounded_ratio, utc_date, week_start, word_count
from querylens.functions.dwell import bucket_label, dwell_bucket_order
from querylens.operators.clicks import click_rollup, clicked_query_ids, distinct_clicks_by
from querylens.operators.common import distinct_queries, top_k_per_group, with_click_counts


def _since(as_of: dt.datetime, days: int) -> dt.datetime:
    return as_of - dt.timedelta(days=days)


def _ctr_by_text(q: DataFrame, clicks: DataFrame) -> DataFrame:
    flagged = q.join(clicked_query_ids(clicks), "query_id", "left")
    return (
        flagged.groupBy("query_text_normalized")
        .agg(F.count(F.lit(1)).alias("total_queries"),
             F.count("clicked").alias("queries_with_clicks"))
        .withColumn("ctr_percent",
                    rounded_ratio(F.col("queries_with_clicks"), F.col("total_queries"), 2, 100, 5))
    )


def ctr_by_query(queries: DataFrame, clicks: DataFrame, min_queries: int = 2) -> DataFrame:
    """Click-through per normalized text over searches that showed results.

    A query counts as clicked when any click row carries its id. Texts with
    fewer than ``min_queries`` such searches are left out.
    """
    q = distinct_queries(queries.where(F.col("result_count") > 0), "query_text_normalized")
    return (
        _ctr_by_text(q, clicks)
        .where(F.col("total_queries") >= min_queries)
        .orderBy(F.desc("total_queries"), F.desc("ctr_percent"),
                 F.asc_nulls_last("query_text_normalized"))
    )


def ctr_by_query_recent(queries: DataFrame, clicks: DataFrame, as_of: dt.datetime,
                        days: int = 30) -> DataFrame:
    """Click-through per text for searches since ``as_of - days`` that showed results."""
    recent = queries.where((F.col("result_count") > 0)
                           & (F.col("submitted_at") >= F.lit(_since(as_of, days))))
    q = distinct_queries(recent, "query_text_normalized")
    return _ctr_by_text(q, clicks).orderBy(F.desc("total_queries"),
                                           F.asc_nulls_last("query_text_normalized"))


def daily_zero_counts(queries: DataFrame) -> DataFrame:
    """Per UTC date: ``total_queries`` and ``zero_result_queries`` over distinct queries."""
    q = distinct_queries(queries, "submitted_at", "result_count")
    return (
        q.groupBy(utc_date(F.col("submitted_at")).alias("query_date"))
        .agg(F.count(F.lit(1)).alias("total_queries"),
             F.count_if(F.col("result_count") == 0).alias("zero_result_queries"))
    )


def zero_result_rate_daily(queries: DataFrame) -> DataFrame:
    """Daily share of searches that returned no results, newest date first."""
    return (
        daily_zero_counts(queries)
        .withColumn("zero_result_rate_pct",
                    rounded_ratio(F.col("zero_result_queries"), F.col("total_queries"), 2, 100, 5))
        .orderBy(F.desc("query_date"))
    )


def zero_result_feed(queries: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """Every zero-result search with its time, session and user, newest first.

    ``since`` keeps searches submitted at or after it; the bound reaches the scan.
    """
    zero = queries.where(F.col("result_count") == 0)
    if since is not None:
        zero = zero.where(F.col("submitted_at") >= F.lit(since))
    return (
        distinct_queries(zero, "submitted_at", "session_id", "user_id", "query_text_normalized")
        .orderBy(F.desc("submitted_at"), F.asc("query_id"))
    )


def session_stats(sessions: DataFrame, queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per session: queries, clicks, deepest position, first and last query time.

    Queries are rolled up per session before meeting the sessions table, so a
    session with many queries costs one partial-aggregate row per task.
    """
    q = distinct_queries(queries, "session_id", "query_position", "submitted_at")
    per_session = (
        with_click_counts(q, click_rollup(clicks))
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("query_count"),
             F.sum("click_count").alias("click_count"),
             F.max("query_position").alias("max_depth"),
             F.min("submitted_at").alias("first_query_at"),
             F.max("submitted_at").alias("last_query_at"))
    )
    return (
        sessions.select("session_id").distinct()
        .join(per_session, "session_id", "left")
        .select("session_id",
                F.coalesce("query_count", F.lit(0)).alias("query_count"),
                F.coalesce("click_count", F.lit(0)).cast("bigint").alias("click_count"),
                "max_depth", "first_query_at", "last_query_at")
    )


def session_funnel(sessions: DataFrame, queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Sessions grouped by query count, with abandonment and mean duration.

    ``abandoned_sessions`` and its rate are NULL, not 0, for a group without
    an abandoned session; the group of empty sessions has NULL duration.
    """
    stats = session_stats(sessions, queries, clicks)
    duration_us = F.unix_micros("last_query_at") - F.unix_micros("first_query_at")
    return (
        stats.groupBy(F.col("query_count").alias("queries_in_session"))
        .agg(F.count(F.lit(1)).alias("session_count"),
             F.sum(F.when(F.col("click_count") == 0, F.lit(1))).alias("abandoned_sessions"),
             F.sum(duration_us).alias("_dur_sum"),
             F.count(duration_us).alias("_dur_n"))
        .select("queries_in_session", "session_count", "abandoned_sessions",
                rounded_ratio(F.col("abandoned_sessions"), F.col("session_count"), 2, 100, 5)
                .alias("abandonment_rate_pct"),
                rounded_ratio(F.col("_dur_sum"), F.col("_dur_n") * 1_000_000, 2, 1, 14)
                .alias("avg_session_duration_secs"))
        .orderBy("queries_in_session")
    )


def top_queries_rolling(queries: DataFrame, as_of: dt.datetime, days: int = 7,
                        k: int = 25) -> DataFrame:
    """The ``k`` most searched texts since ``as_of - days`` with their rank among all texts.

    The top k is cut first (``TakeOrderedAndProject``) and ranked afterwards:
    every text that outranks a kept text is itself kept, so the ranks equal
    the ranks among all texts while the rank window sees only k rows.
    """
    recent = queries.where(F.col("submitted_at") >= F.lit(_since(as_of, days)))
    q = distinct_queries(recent, "query_text_normalized", "result_count", "response_time_ms")
    per_text = (
        q.groupBy(F.col("query_text_normalized").alias("query"))
        .agg(F.count(F.lit(1)).alias("search_volume"),
             F.avg("result_count").alias("avg_results_shown"),
             F.sum("response_time_ms").alias("_lat_sum"),
             F.count("response_time_ms").alias("_lat_n"))
    )
    top = per_text.orderBy(F.desc("search_volume"), F.asc_nulls_last("query")).limit(k)
    return (
        top.withColumn("popularity_rank",
                       F.rank().over(Window.orderBy(F.desc("search_volume"))))
        .select("query", "search_volume", "avg_results_shown",
                rounded_ratio(F.col("_lat_sum"), F.col("_lat_n"), 0).cast("bigint")
                .alias("avg_latency_ms"),
                "popularity_rank")
        .orderBy(F.desc("search_volume"), F.asc_nulls_last("query"))
    )


def _dwell_buckets(clicks: DataFrame) -> DataFrame:
    c = distinct_clicks_by(clicks, "click_id", "dwell_time_ms")
    return c.groupBy(dwell_bucket_order(F.col("dwell_time_ms")).alias("_order")).agg(
        F.count(F.lit(1)).alias("click_count"))


def dwell_distribution(clicks: DataFrame) -> DataFrame:
    """Clicks per dwell bucket with their share of all clicks.

    The share's denominator is a window over the at most six bucket rows.
    """
    b = _dwell_buckets(clicks)
    total = F.sum("click_count").over(Window.partitionBy())
    return (
        b.select(bucket_label(F.col("_order")).alias("dwell_bucket"), "click_count",
                 rounded_ratio(F.col("click_count"), total, 2, 100, 5).alias("pct_of_clicks"),
                 "_order")
        .orderBy("_order").drop("_order")
    )


def dash_dwell(clicks: DataFrame) -> DataFrame:
    """Clicks per dwell bucket with the dashboard's plain labels."""
    b = _dwell_buckets(clicks)
    return (
        b.select(bucket_label(F.col("_order"), dashboard=True).alias("bucket"),
                 F.col("click_count").alias("clicks"), "_order")
        .orderBy("_order").drop("_order")
    )


def query_length_profile(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Volume, zero-result and click-through percentages by query length in words."""
    q = distinct_queries(queries, "query_text_normalized", "result_count")
    flagged = q.join(clicked_query_ids(clicks), "query_id", "left")
    return (
        flagged.groupBy(word_count(F.col("query_text_normalized")).alias("words"))
        .agg(F.count(F.lit(1)).alias("queries"),
             F.count_if(F.col("result_count") == 0).alias("zero_result_queries"),
             F.count("clicked").alias("_clicked"))
        .select("words", "queries", "zero_result_queries",
                rounded_ratio(F.col("zero_result_queries"), F.col("queries"), 2, 100, 5)
                .alias("zero_pct"),
                rounded_ratio(F.col("_clicked"), F.col("queries"), 2, 100, 5).alias("clicked_pct"))
        .orderBy(F.asc_nulls_last("words"))
    )


def new_vs_returning_daily(queries: DataFrame) -> DataFrame:
    """Per day: active, first-time and returning searchers, and the newcomers' queries.

    Queries are rolled up to one row per (user, date) with partial
    aggregation first, so a heavy account costs one row per task and date;
    the per-user window then spans only that user's active dates.
    """
    q = distinct_queries(queries.where(F.col("user_id").isNotNull()), "user_id", "submitted_at")
    per_user_day = q.groupBy("user_id", utc_date(F.col("submitted_at")).alias("query_date")).agg(
        F.count(F.lit(1)).alias("n"))
    first = F.min("query_date").over(Window.partitionBy("user_id"))
    is_new = F.col("query_date") == F.col("_first")
    return (
        per_user_day.withColumn("_first", first)
        .groupBy("query_date")
        .agg(F.count(F.lit(1)).alias("active_users"),
             F.count_if(is_new).alias("new_users"),
             F.coalesce(F.sum(F.when(is_new, F.col("n"))), F.lit(0)).alias("queries_by_new"))
        .select("query_date", "active_users", "new_users",
                (F.col("active_users") - F.col("new_users")).alias("returning_users"),
                "queries_by_new")
        .orderBy("query_date")
    )


def zero_result_texts_weekly(queries: DataFrame, k: int = 20) -> DataFrame:
    """Each week's ``k`` most frequent zero-result texts, ties by text."""
    zero = queries.where((F.col("result_count") == 0) & F.col("query_text_normalized").isNotNull())
    q = distinct_queries(zero, "query_text_normalized", "submitted_at")
    counts = q.groupBy(week_start(utc_date(F.col("submitted_at"))).alias("week_start"),
                       "query_text_normalized").agg(F.count(F.lit(1)).alias("zero_result_queries"))
    top = top_k_per_group(counts, ["week_start"],
                          [F.desc("zero_result_queries"), F.asc("query_text_normalized")], k,
                          salt_col="query_text_normalized")
    return top.select("week_start", "query_text_normalized", "zero_result_queries",
                      "position").orderBy("week_start", "position")


def _query_flags(queries: DataFrame, clicks: DataFrame, *cols: str) -> DataFrame:
    q = distinct_queries(queries, "result_count", *cols)
    return with_click_counts(q, click_rollup(clicks))


def weekly_kpis(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per Monday week: volume, clicked, zero-result and abandoned searches with percentages."""
    f = _query_flags(queries, clicks, "submitted_at")
    has_results = F.col("result_count") > 0
    return (
        f.groupBy(week_start(utc_date(F.col("submitted_at"))).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("queries"),
             F.count_if(F.col("click_count") > 0).alias("clicked_queries"),
             F.count_if(F.col("result_count") == 0).alias("zero_result_queries"),
             F.count_if(has_results & (F.col("click_count") == 0)).alias("abandoned_queries"),
             F.count_if(has_results).alias("_with_results"))
        .select("week_start", "queries", "clicked_queries", "zero_result_queries",
                "abandoned_queries",
                rounded_ratio(F.col("clicked_queries"), F.col("queries"), 2, 100, 5).alias("ctr_pct"),
                rounded_ratio(F.col("zero_result_queries"), F.col("queries"), 2, 100, 5)
                .alias("zero_pct"),
                rounded_ratio(F.col("abandoned_queries"), F.col("_with_results"), 2, 100, 5)
                .alias("abandon_pct"))
        .orderBy("week_start")
    )


def country_daily_breakdown(queries: DataFrame, users: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per day and user country: searches, distinct users and share of searches clicked.

    Queries are rolled up per (user, date) before the join to users, so the
    join is one row per active user-day and heavy accounts cause no skew.
    """
    f = _query_flags(queries, clicks, "user_id", "submitted_at")
    per_user_day = (
        f.where(F.col("user_id").isNotNull())
        .groupBy("user_id", utc_date(F.col("submitted_at")).alias("query_date"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("click_count") > 0).alias("clicked"))
    )
    u = users.select("user_id", F.coalesce(F.col("country_code"), F.lit("unknown"))
                     .alias("country_code"))
    return (
        per_user_day.join(u, "user_id")
        .groupBy("query_date", "country_code")
        .agg(F.sum("n").alias("queries"), F.count(F.lit(1)).alias("users"),
             F.sum("clicked").alias("_clicked"))
        .select("query_date", "country_code", "queries", "users",
                rounded_ratio(F.col("_clicked"), F.col("queries"), 4, 1, 5).alias("clicked_share"))
        .orderBy("query_date", "country_code")
    )


def satisfied_click_rate(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per query category: clicks, satisfied (>= 30 s), bounce (< 5 s) and no-return clicks."""
    c = distinct_clicks_by(clicks, "query_id", "dwell_time_ms")
    dwell = F.col("dwell_time_ms")
    per_query = c.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(dwell >= 30_000).alias("satisfied"),
        F.count_if(dwell < 5_000).alias("bounce"),
        F.count_if(dwell.isNull()).alias("no_return"))
    q = distinct_queries(queries, "query_category")
    return (
        per_query.join(q, "query_id")
        .groupBy("query_category")
        .agg(F.sum("clicks").alias("clicks"), F.sum("satisfied").alias("satisfied_clicks"),
             F.sum("bounce").alias("bounce_clicks"), F.sum("no_return").alias("no_return_clicks"))
        .withColumn("satisfied_share",
                    rounded_ratio(F.col("satisfied_clicks"), F.col("clicks"), 4, 1, 5))
        .orderBy(F.asc_nulls_last("query_category"))
    )


def user_activity_summary(users: DataFrame, sessions: DataFrame, queries: DataFrame,
                          clicks: DataFrame) -> DataFrame:
    """Per user: sessions, queries, clicks, active days, first and last search."""
    f = _query_flags(queries.where(F.col("user_id").isNotNull()), clicks, "user_id", "submitted_at")
    per_user = f.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("queries"),
        F.sum("click_count").alias("clicks"),
        F.count_distinct(utc_date(F.col("submitted_at"))).alias("active_days"),
        F.min("submitted_at").alias("first_query_at"),
        F.max("submitted_at").alias("last_query_at"))
    per_user_sessions = (sessions.where(F.col("user_id").isNotNull())
                         .groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions")))
    return (
        users.select("user_id", "device_type")
        .join(per_user_sessions, "user_id", "left")
        .join(per_user, "user_id", "left")
        .select("user_id", "device_type",
                F.coalesce("sessions", F.lit(0)).alias("sessions"),
                F.coalesce("queries", F.lit(0)).alias("queries"),
                F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
                F.coalesce("active_days", F.lit(0)).alias("active_days"),
                "first_query_at", "last_query_at")
    )


def latency_by_category(queries: DataFrame) -> DataFrame:
    """Exact latency profile per category: mean, p50, p95, p99 and share above 1 s.

    A category without any latency has a row with a count of 0 and NULL figures.

    ``percentile`` keeps a value-to-count map per group, which stays small
    for integer milliseconds, and is continuous with linear interpolation.
    """
    q = distinct_queries(queries, "query_category", "response_time_ms")
    rt = F.col("response_time_ms")
    pct = F.percentile(rt, F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)))
    return (
        q.groupBy("query_category")
        .agg(F.count(rt).alias("latencies"), F.avg(rt).alias("avg_ms"),
             pct.alias("_p"), F.count_if(rt > 1000).alias("_slow"))
        .select("query_category", "latencies", "avg_ms",
                F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms"),
                F.col("_p")[2].alias("p99_ms"),
                F.try_divide("_slow", "latencies").alias("slow_share"))
        .orderBy(F.asc_nulls_last("query_category"))
    )


def late_click_days(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per query date: matched clicks, those on a later UTC date, and the latest click date."""
    c = distinct_clicks_by(clicks, "query_id", "clicked_at")
    q = distinct_queries(queries, "submitted_at")
    joined = c.join(q, "query_id").select(
        utc_date(F.col("submitted_at")).alias("query_date"),
        utc_date(F.col("clicked_at")).alias("click_date"))
    return (
        joined.groupBy("query_date")
        .agg(F.count(F.lit(1)).alias("clicks"),
             F.count_if(F.col("click_date") > F.col("query_date")).alias("late_clicks"),
             F.max("click_date").alias("latest_click_date"))
        .orderBy("query_date")
    )


def reformulation_pairs(queries: DataFrame) -> DataFrame:
    """Counts of each (parent text, child text) rewrite, over children whose parent exists."""
    children = distinct_queries(queries.where(F.col("parent_query_id").isNotNull()),
                                "parent_query_id", "query_text_normalized", "session_id",
                                "result_count")
    parents = distinct_queries(queries, "query_text_normalized").select(
        F.col("query_id").alias("parent_query_id"),
        F.col("query_text_normalized").alias("parent_text"))
    return (
        children.join(parents, "parent_query_id")
        .groupBy("parent_text", F.col("query_text_normalized").alias("child_text"))
        .agg(F.count(F.lit(1)).alias("pair_count"),
             F.count_distinct("session_id").alias("sessions"),
             F.count_if(F.col("result_count") == 0).alias("zero_result_children"))
        .orderBy(F.desc("pair_count"), F.asc_nulls_last("parent_text"),
                 F.asc_nulls_last("child_text"))
    )


def abandonment_by_source(sessions: DataFrame, queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per traffic source and platform: sessions, searching sessions and their abandonment.

    A searching session is abandoned when none of its queries was clicked.
    NULL source or platform is reported as 'unknown'.
    """
    stats = session_stats(sessions, queries, clicks)
    source = sessions.select("session_id",
                             F.coalesce("session_source", F.lit("unknown")).alias("session_source"),
                             F.coalesce("platform", F.lit("unknown")).alias("platform"))
    searching = F.col("query_count") > 0
    return (
        stats.join(source, "session_id")
        .groupBy("session_source", "platform")
        .agg(F.count(F.lit(1)).alias("sessions"),
             F.count_if(searching).alias("searching_sessions"),
             F.count_if(searching & (F.col("click_count") == 0)).alias("abandoned_sessions"),
             F.sum("query_count").alias("_queries"))
        .select("session_source", "platform", "sessions", "searching_sessions",
                "abandoned_sessions",
                rounded_ratio(F.col("abandoned_sessions"), F.col("searching_sessions"), 2, 100, 5)
                .alias("abandonment_pct"),
                rounded_ratio(F.col("_queries"), F.col("searching_sessions"), 2, 1, 12)
                .alias("queries_per_searching_session"))
        .orderBy("session_source", "platform")
    )


# Upper bounds (exclusive, in ms) of the latency bands and their labels, in order.
LATENCY_BANDS = [(100, "<100ms"), (200, "100-200ms"), (500, "200-500ms"), (1000, "500ms-1s"),
                 (None, ">=1s")]


def latency_ctr_curve(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Click-through of searches that showed results, by response-time band.

    Shows how slow searches cost clicks. Queries without a latency form the
    'unknown' band, ordered last.
    """
    q = distinct_queries(queries.where(F.col("result_count") > 0), "response_time_ms")
    flagged = q.join(clicked_query_ids(clicks), "query_id", "left")
    rt = F.col("response_time_ms")
    order = F.when(rt.isNull(), F.lit(len(LATENCY_BANDS)))
    label = F.when(rt.isNull(), F.lit("unknown"))
    for i, (upper, name) in enumerate(LATENCY_BANDS):
        cond = rt < upper if upper is not None else F.lit(True)
        order = order.when(cond, F.lit(i))
        label = label.when(cond, F.lit(name))
    return (
        flagged.groupBy(order.alias("_order"), label.alias("latency_band"))
        .agg(F.count(F.lit(1)).alias("queries"), F.count("clicked").alias("clicked_queries"))
        .withColumn("ctr_pct", rounded_ratio(F.col("clicked_queries"), F.col("queries"), 2, 100, 5))
        .orderBy("_order").drop("_order")
    )


def trending_texts_weekly(queries: DataFrame, k: int = 20, weeks: int = 4) -> DataFrame:
    """Each week's ``k`` texts whose searches rose most above their mean of the ``weeks`` before.

    A week is reported only if each of those weeks holds a search of any kind. Counts are
    carried forward to the weeks that compare with them, so no text's history is sorted.
    """
    q = distinct_queries(queries, "submitted_at", "query_text_normalized")
    counts = (q.groupBy(week_start(utc_date(F.col("submitted_at"))).alias("week_start"), "query_text_normalized")
              .agg(F.count(F.lit(1)).alias("searches")))
    later = F.explode(F.array(*(F.date_add("week_start", 7 * n) for n in range(1, weeks + 1)))).alias("week_start")
    comparable = (counts.select("week_start").distinct().select(later)
                  .groupBy("week_start").agg(F.count(F.lit(1)).alias("_before")).where(F.col("_before") == weeks))
    texts = counts.where(F.col("query_text_normalized").isNotNull())
    rises = (texts.withColumn("_earlier", F.lit(0).cast("bigint"))
             .unionByName(texts.select(later, "query_text_normalized", F.lit(0).cast("bigint").alias("searches"),
                                       F.col("searches").alias("_earlier")))
             .groupBy("week_start", "query_text_normalized")
             .agg(F.sum("searches").alias("searches"), (F.sum("_earlier") / weeks).alias("baseline"))
             .withColumn("rise", F.col("searches") - F.col("baseline")).where(F.col("rise") > 0)
             .join(comparable, "week_start", "left_semi"))
    top = top_k_per_group(rises, ["week_start"], [F.desc("rise"), F.asc("query_text_normalized")], k,
                          position_col="place", salt_col="query_text_normalized")
    return top.select("week_start", "query_text_normalized", "place", "searches", "baseline", "rise").orderBy("week_start", "place")
