"""Reports over a database statement log (one row per executed statement)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slow_statements(log: DataFrame, k: int = 10, snippet_chars: int = 80) -> DataFrame:
    """The ``k`` statements with the largest total run time.

    Statements group by their exact text; the snippet is only for display,
    so two kept statements may share one.
    """
    per_statement = log.groupBy("statement").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("exec_ms").alias("_total"),
        F.sum("rows").alias("rows"))
    top = per_statement.orderBy(F.desc("_total"), F.asc("statement")).limit(k)
    return (
        top.select(F.substring("statement", 1, snippet_chars).alias("query_snippet"), "calls",
                   F.round(F.col("_total") / F.col("calls"), 2).alias("avg_ms"),
                   F.round(F.col("_total"), 0).alias("total_ms"), "rows", "_total", "statement")
        .orderBy(F.desc("_total"), F.asc("statement"))
        .drop("_total", "statement")
    )
