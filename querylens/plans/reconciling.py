"""Stored marts are compared with what the log says they should hold."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from querylens import schemas
from querylens.operators import marts
from querylens.operators.common import materialize
from querylens.plans.nightly import TOP_QUERIES_DAYS
from querylens.plans.params import RECONCILED_RUN_DATES
from querylens.sources import LogTables


def compare_rows(stored: DataFrame, recomputed: DataFrame, keys: Sequence[str], schema: StructType) -> DataFrame:
    """One row per key found on either side: the keys, its status and the columns that differ.

    The status is 'equal', 'differs', 'missing' (only recomputed) or 'unbacked' (only stored).
    Both sides are compared in the types of ``schema``, and NULL equals only NULL. Each side
    holds a key once, or several times with equal rows.
    """
    values = sorted(set(schema.fieldNames()) - set(keys))

    def side(rows: DataFrame, name: str) -> DataFrame:
        typed = rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))
        return typed.select(*keys, F.struct(*values).alias(name))

    both = (side(stored, "old").unionByName(side(recomputed, "new"), allowMissingColumns=True)
            .groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new")))
    on_both_sides = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed = F.array_compact(F.array(*(F.when(on_both_sides & ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in values)))
    return both.withColumn("differing", changed).select(
        *keys, F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "unbacked")
        .when(F.size("differing") > 0, "differs").otherwise("equal").alias("status"), "differing")


def recomputed_marts(staged: DataFrame, run_dates: Sequence[dt.date]) -> tuple[DataFrame, DataFrame]:
    """The daily summary, and the top queries of the windows that end on ``run_dates``."""
    windows = [marts.top_queries_window(staged, day - dt.timedelta(days=TOP_QUERIES_DAYS), day, upper_bound=True) for day in run_dates]
    return marts.daily_summary(staged), reduce(DataFrame.unionByName, windows)


def reconcile(staged: DataFrame, summary: DataFrame, top_queries: DataFrame, run_dates: Sequence[dt.date]) -> DataFrame:
    """Compare both stored marts with the staged log; no mart is changed.

    Columns: mart, mart_date, query_text_normalized (NULL for daily rows), status and differing.
    """
    daily, top = recomputed_marts(staged, run_dates)
    days = compare_rows(summary, daily, ["summary_date"], schemas.DAILY_SUMMARY)
    texts = compare_rows(top_queries, top, ["window_start", "query_text_normalized"], schemas.TOP_QUERIES)
    return (days.select(F.lit("daily_summary").alias("mart"), F.col("summary_date").alias("mart_date"),
                        F.lit(None).cast("string").alias("query_text_normalized"), "status", "differing")
            .unionByName(texts.select(F.lit("top_queries").alias("mart"), F.col("window_start").alias("mart_date"),
                                      "query_text_normalized", "status", "differing")))


def reconcile_marts(spark: SparkSession, root: str) -> DataFrame:
    """Compare the snapshot's stored marts with its log."""
    t = LogTables(spark, root)
    staged = materialize(marts.stage_query_events(t.queries, t.sessions, t.users, t.click_events), "staged-log")
    return reconcile(staged, t.read("summary_prior"), t.read("top_queries_prior"), RECONCILED_RUN_DATES)
