"""Analytics reports as jobs of ``(spark, root)``: each reads the log under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querylens.operators import behaviour, click_model, click_scores, clicks, dashboard, results
from querylens.plans.params import DASHBOARD_AS_OF, MODEL_CUTOFF, REPORT_AS_OF
from querylens.sources import LogTables


def ctr_by_query(spark: SparkSession, root: str) -> DataFrame:
    """Click-through per normalized text over searches with results, for texts searched at least twice."""
    t = LogTables(spark, root)
    return behaviour.ctr_by_query(t.queries, t.click_events)


def ctr_by_query_recent(spark: SparkSession, root: str) -> DataFrame:
    """Click-through per text over the last 30 days of searches with results."""
    t = LogTables(spark, root)
    return behaviour.ctr_by_query_recent(t.queries, t.click_events, REPORT_AS_OF)


def zero_result_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily count and share of zero-result searches, newest date first."""
    return behaviour.zero_result_rate_daily(LogTables(spark, root).queries)


def zero_result_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every zero-result search with its time, session and user, newest first."""
    return behaviour.zero_result_feed(LogTables(spark, root).queries)


def session_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per session: queries, clicks, deepest position, first and last query time."""
    t = LogTables(spark, root)
    return behaviour.session_stats(t.sessions, t.queries, t.click_events)


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions grouped by query count, with abandonment and mean duration."""
    t = LogTables(spark, root)
    return behaviour.session_funnel(t.sessions, t.queries, t.click_events)


def top_queries_rolling(spark: SparkSession, root: str) -> DataFrame:
    """The 25 most searched texts of the trailing week, ranked among all texts."""
    return behaviour.top_queries_rolling(LogTables(spark, root).queries, REPORT_AS_OF)


def position_bias(spark: SparkSession, root: str) -> DataFrame:
    """Click-through and mean dwell per result rank."""
    t = LogTables(spark, root)
    return results.position_bias(t.search_results, t.click_events)


def dwell_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per dwell-time bucket with their share of all clicks."""
    return behaviour.dwell_distribution(LogTables(spark, root).click_events)


def query_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volume, zero-result and click-through percentages by query length in words."""
    t = LogTables(spark, root)
    return behaviour.query_length_profile(t.queries, t.click_events)


def new_vs_returning_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: active, first-time and returning searchers."""
    return behaviour.new_vs_returning_daily(LogTables(spark, root).queries)


def zero_result_texts_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Each week's twenty most frequent zero-result texts."""
    return behaviour.zero_result_texts_weekly(LogTables(spark, root).queries)


def reformulation_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each (parent text, reformulated text) pair."""
    return behaviour.reformulation_pairs(LogTables(spark, root).queries)


def domain_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Per result domain: impressions, clicks, click-through, mean rank and dwell."""
    t = LogTables(spark, root)
    return results.domain_ctr(t.search_results, t.click_events)


def result_type_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Click-through per result rank and result type."""
    t = LogTables(spark, root)
    return results.result_type_ctr(t.search_results, t.click_events)


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: sessions, queries, clicks, active days, first and last search."""
    t = LogTables(spark, root)
    return behaviour.user_activity_summary(t.users, t.sessions, t.queries, t.click_events)


def latency_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Exact latency mean and percentiles per query category."""
    return behaviour.latency_by_category(LogTables(spark, root).queries)


def country_daily_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per day and user country: searches, distinct users, share clicked."""
    t = LogTables(spark, root)
    return behaviour.country_daily_breakdown(t.queries, t.users, t.click_events)


def satisfied_click_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per query category: share of clicks that kept the user 30 s or more."""
    t = LogTables(spark, root)
    return behaviour.satisfied_click_rate(t.queries, t.click_events)


def weekly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures per Monday week."""
    t = LogTables(spark, root)
    return behaviour.weekly_kpis(t.queries, t.click_events)


def late_click_days(spark: SparkSession, root: str) -> DataFrame:
    """Per query date: clicks that land on a later date than their query."""
    t = LogTables(spark, root)
    return behaviour.late_click_days(t.queries, t.click_events)


def expected_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Observed versus position-model expected clicks per query text."""
    t = LogTables(spark, root)
    return results.expected_clicks(t.search_results, t.click_events, t.queries)


def fit_position_decay(spark: SparkSession, root: str) -> DataFrame:
    """Click-weighted fit of top-rank click probability and decay rate."""
    t = LogTables(spark, root)
    return results.fit_position_decay(t.search_results, t.click_events)


def dash_top_queries(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard: the ten most searched (text, category) pairs."""
    t = LogTables(spark, root)
    return dashboard.dash_top_queries(t.queries, t.click_events)


def dash_daily(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard: daily volume and zero-result percentage over the last 30 days."""
    return dashboard.dash_daily(LogTables(spark, root).queries, DASHBOARD_AS_OF)


def dash_position_bias(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard: impressions, clicks and click-through per position."""
    t = LogTables(spark, root)
    return dashboard.dash_position_bias(t.search_results, t.click_events)


def dash_dwell(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard: clicks per dwell-time bucket."""
    return dashboard.dash_dwell(LogTables(spark, root).click_events)


def dash_session_depth(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard: sessions by the highest query position they reached."""
    return dashboard.dash_session_depth(LogTables(spark, root).queries)


def dash_devices(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard: searches per device type."""
    t = LogTables(spark, root)
    return dashboard.dash_devices(t.queries, t.users)


def dash_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard headline row counted over query-to-click join rows."""
    t = LogTables(spark, root)
    return dashboard.dash_kpis(t.queries, t.click_events)


def dash_kpis_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard headline row counted once per query."""
    t = LogTables(spark, root)
    return dashboard.dash_kpis_corrected(t.queries, t.click_events)


def position_click_model(spark: SparkSession, root: str) -> DataFrame:
    """Per-rank examination and per (text, domain) attractiveness, fitted by EM."""
    t = LogTables(spark, root)
    return click_model.position_click_model(t.search_results, t.click_events, t.queries)


def click_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per query id: distinct clicks and mean and longest dwell."""
    return clicks.click_rollup(LogTables(spark, root).click_events)


def abandonment_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per session source and platform: searching sessions and their abandonment."""
    t = LogTables(spark, root)
    return behaviour.abandonment_by_source(t.sessions, t.queries, t.click_events)


def latency_ctr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Click-through of searches with results by response-time band."""
    t = LogTables(spark, root)
    return behaviour.latency_ctr_curve(t.queries, t.click_events)


def domain_position_lift(spark: SparkSession, root: str) -> DataFrame:
    """Which domains are clicked more, or less, than others at the same rank."""
    t = LogTables(spark, root)
    return results.domain_position_lift(t.search_results, t.click_events)


def score_result_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Chance of a click on every result shown since the cutoff, learnt from earlier searches."""
    t = LogTables(spark, root)
    return click_scores.score_result_clicks(t.queries, t.search_results, t.click_events, MODEL_CUTOFF)


def trending_texts_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Each week's twenty texts whose searches rose most above the four weeks before."""
    return behaviour.trending_texts_weekly(LogTables(spark, root).queries)


def relevance_order_eval(spark: SparkSession, root: str) -> DataFrame:
    """Gain of the order shown and of the order by relevance score, per query category."""
    t = LogTables(spark, root)
    return results.relevance_order_eval(t.queries, t.search_results, t.click_events)
