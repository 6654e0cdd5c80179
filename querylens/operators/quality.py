"""Data-quality rules over the raw log, and the zero-result spike monitor."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Accepted values of the log's categorical columns.
QUERY_CATEGORIES = ("informational", "navigational", "transactional")
DEVICE_TYPES = ("desktop", "mobile", "tablet")
PLATFORMS = ("web", "ios", "android")


@dataclass(frozen=True)
class Reference:
    """Rows of ``table`` whose non-NULL ``column`` matches no ``target_column`` of ``target``."""

    rule: str
    table: str
    column: str
    target: str
    target_column: str


REFERENCES = [
    Reference("queries_session_id_in_sessions", "queries", "session_id", "sessions", "session_id"),
    Reference("queries_user_id_in_users", "queries", "user_id", "users", "user_id"),
    Reference("sessions_user_id_in_users", "sessions", "user_id", "users", "user_id"),
    Reference("queries_parent_query_id_in_queries", "queries", "parent_query_id", "queries",
              "query_id"),
    Reference("search_results_query_id_in_queries", "search_results", "query_id", "queries",
              "query_id"),
    Reference("click_events_query_id_in_queries", "click_events", "query_id", "queries", "query_id"),
    Reference("click_events_result_id_in_search_results", "click_events", "result_id",
              "search_results", "result_id"),
]


def _dangling(ref: Reference, tables: dict[str, DataFrame]) -> DataFrame:
    """Count of dangling references, repeats included.

    The referencing side is first reduced to one row per value with its
    row count, so a heavily repeated value (a heavy user, a popular parent)
    is a single row by the time it meets the anti join.
    """
    per_value = (tables[ref.table].where(F.col(ref.column).isNotNull())
                 .groupBy(F.col(ref.column).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    targets = tables[ref.target].select(F.col(ref.target_column).alias("_v")).distinct()
    return (per_value.join(targets, "_v", "left_anti")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))
            .select(F.lit(ref.rule).alias("rule"), F.col("violations").cast("bigint")))


def _not_in(col: str, accepted: tuple[str, ...]) -> F.Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(*accepted)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation count per key, not-NULL, accepted-value and reference rule.

    ``tables`` maps users, sessions, queries, search_results and
    click_events to their raw DataFrames. Unique rules count rows beyond the
    first per id; the single-table rules of a table share one scan.
    """
    q, c = tables["queries"], tables["click_events"]
    q_rules = q.agg(
        (F.count(F.lit(1)) - F.count_distinct("query_id")).alias("queries_query_id_unique"),
        F.count_if(F.col("user_id").isNull()).alias("queries_user_id_not_null"),
        F.count_if(_not_in("query_category", QUERY_CATEGORIES)).alias("queries_query_category_accepted"),
        F.count_if(F.col("result_count") < 0).alias("queries_result_count_non_negative"))
    c_rules = c.agg(
        (F.count(F.lit(1)) - F.count_distinct("click_id")).alias("click_events_click_id_unique"),
        F.count_if(F.col("user_id").isNull()).alias("click_events_user_id_not_null"))
    u_rules = tables["users"].agg(
        F.count_if(_not_in("device_type", DEVICE_TYPES)).alias("users_device_type_accepted"))
    s_rules = tables["sessions"].agg(
        F.count_if(_not_in("platform", PLATFORMS)).alias("sessions_platform_accepted"))

    def as_rows(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("violations"))
            for name in df.columns])).alias("r")).select("r.*")

    parts = [as_rows(q_rules), as_rows(c_rules), as_rows(u_rules), as_rows(s_rules)]
    parts += [_dangling(ref, tables) for ref in REFERENCES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class ConstraintViolation(Exception):
    """Raised when a rule configured to fail has violations."""


def enforce(results: DataFrame, severities: dict[str, str]) -> list[tuple[str, int]]:
    """Apply per-rule severities (``"fail"``, ``"warn"`` or ``"ignore"``) to rule counts.

    Returns the violated rules. Warns through logging; raises
    :class:`ConstraintViolation` listing every violated rule set to fail.
    """
    violated = [(r["rule"], r["violations"]) for r in results.where(F.col("violations") > 0).collect()]
    failing = []
    for rule, n in violated:
        level = severities.get(rule, "warn")
        if level == "fail":
            failing.append(f"{rule}: {n}")
        elif level == "warn":
            log.warning("constraint %s violated by %d rows", rule, n)
    if failing:
        raise ConstraintViolation("; ".join(failing))
    return violated
