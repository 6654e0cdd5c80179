"""Jobs of ``(spark, root)`` for chains, cohorts, derived columns, quality and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querylens.operators import (approx, chains, cohorts, derive, quality, rewrites,
                                 statements, timeseries)
from querylens.operators.common import materialize
from querylens.plans.params import SPINE_END, SPINE_START
from querylens.sources import LogTables


def reformulation_chains(spark: SparkSession, root: str) -> DataFrame:
    """Every query reachable from an original query, with depth and id path."""
    return chains.reformulation_chains(LogTables(spark, root).queries)


def reformulation_chain_roots(spark: SparkSession, root: str) -> DataFrame:
    """Every query's chain root and depth, NULL below a break or cycle."""
    return chains.chain_roots(LogTables(spark, root).queries)


def reformulation_success(spark: SparkSession, root: str) -> DataFrame:
    """Share of reformulation chains that ended in a click, by length and first category."""
    t = LogTables(spark, root)
    return chains.reformulation_success(t.queries, t.click_events)


def zero_result_rewrites(spark: SparkSession, root: str) -> DataFrame:
    """Refined texts that earned a click after a search without results."""
    t = LogTables(spark, root)
    return rewrites.zero_result_rewrites(t.queries, t.click_events)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-seen weekly cohort that searched in each later week."""
    t = LogTables(spark, root)
    return cohorts.cohort_retention(t.users, t.queries)


def cohort_retention_literal(spark: SparkSession, root: str) -> DataFrame:
    """Cohort retention with cohort size counted inside each week group."""
    t = LogTables(spark, root)
    return cohorts.cohort_retention_literal(t.users, t.queries)


def normalize_queries(spark: SparkSession, root: str) -> DataFrame:
    """Each query's text lower-cased and stripped of outer white space."""
    return derive.normalize_queries(LogTables(spark, root).queries)


def sessionize_queries(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per user, split at gaps over 30 minutes."""
    return derive.sessionize_queries(LogTables(spark, root).queries)


def link_reformulations(spark: SparkSession, root: str) -> DataFrame:
    """Reformulation flags and parent links derived from order and suffixes."""
    t = LogTables(spark, root)
    return derive.link_reformulations(t.queries, t.read("refinements"))


def term_scores(spark: SparkSession, root: str) -> DataFrame:
    """Popularity score, query weight and result slots per tracked term."""
    t = LogTables(spark, root)
    return derive.term_scores(t.read("terms"), t.read("interest"))


def term_interest_vs_volume(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily outside interest with daily searches per term."""
    t = LogTables(spark, root)
    return derive.term_interest_vs_volume(t.read("terms"), t.read("interest"), t.queries)


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """A deterministic key per query from its natural key; an error if different ones share a key."""
    keyed = materialize(derive.surrogate_keys(LogTables(spark, root).queries), "surrogate-keys")
    if shared := derive.shared_keys(keyed).take(10):
        raise ValueError(f"different queries share a surrogate key, such as {shared}")
    return keyed


def check_constraints(spark: SparkSession, root: str, severities: dict[str, str] | None = None) -> DataFrame:
    """Violation counts of the log's key, not-null, value and reference rules.

    ``severities`` maps rules to ``"fail"``, ``"warn"`` or ``"ignore"``; a violated rule
    without an entry is a warning, and one set to fail stops the job.
    """
    t = LogTables(spark, root)
    tables = {name: t.read(name) for name in
              ("users", "sessions", "queries", "search_results", "click_events")}
    counts = quality.check_constraints(tables)
    counts = spark.createDataFrame(counts.collect(), counts.schema)
    quality.enforce(counts, severities or {})
    return counts


def zero_result_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Days whose zero-result rate exceeds twice the prior week's pooled rate."""
    return timeseries.zero_result_spikes(LogTables(spark, root).queries)


def rolling_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per day: volume and zero-result counts over the trailing seven days."""
    return timeseries.rolling_daily_metrics(LogTables(spark, root).queries)


def daily_date_spine(spark: SparkSession, root: str) -> DataFrame:
    """A gap-free daily series per query category over the log's quarter."""
    return timeseries.daily_date_spine(LogTables(spark, root).queries, SPINE_START, SPINE_END,
                                       quality.QUERY_CATEGORIES)


def approx_daily_unique_users(spark: SparkSession, root: str) -> DataFrame:
    """Per day: exact distinct queries and estimated distinct users."""
    return approx.approx_daily_unique_users(LogTables(spark, root).queries)


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles per query category."""
    return approx.approx_latency_quantiles(LogTables(spark, root).queries)


def approx_top_texts(spark: SparkSession, root: str) -> DataFrame:
    """Texts above one per cent of all searches, with their counts."""
    return approx.approx_top_texts(LogTables(spark, root).queries)


def slow_statements(spark: SparkSession, root: str) -> DataFrame:
    """The ten database statements with the largest total run time."""
    return statements.slow_statements(LogTables(spark, root).read("statement_log"))
