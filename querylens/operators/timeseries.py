"""Daily series: trailing windows, spikes against a baseline and gap-free spines.

The inputs are daily aggregates (one row per date or per date and
category), so the windows here run over a few thousand rows at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from querylens.functions import safe_divide, utc_date
from querylens.operators.behaviour import daily_zero_counts
from querylens.operators.common import distinct_queries


def rolling_metric(df: DataFrame, date_col: str, value_col: str, days: int,
                   by: tuple[str, ...] = (), fn: str = "sum", name: str | None = None) -> DataFrame:
    """Trailing ``days``-calendar-day aggregate, current day included.

    Missing dates contribute nothing: the frame is a range over the day
    number, not a count of rows.
    """
    w = (Window.partitionBy(*by).orderBy(F.unix_date(F.col(date_col)))
         .rangeBetween(1 - days, 0))
    agg = getattr(F, fn)
    return df.withColumn(name or f"{value_col}_{days}d", agg(value_col).over(w))


def rolling_daily_metrics(queries: DataFrame, days: int = 7) -> DataFrame:
    """Per date with searches: the day's volume and trailing 7-day volume and zero-result counts."""
    daily = daily_zero_counts(queries)
    w = Window.orderBy(F.unix_date("query_date")).rangeBetween(1 - days, 0)
    return (
        daily.select("query_date", F.col("total_queries").alias("queries"),
                     F.sum("total_queries").over(w).alias("queries_7d"),
                     F.sum("zero_result_queries").over(w).alias("zero_result_7d"))
        .withColumn("zero_rate_7d", safe_divide(F.col("zero_result_7d"), F.col("queries_7d")))
        .orderBy("query_date")
    )


def zero_result_spikes(queries: DataFrame, days: int = 7, factor: float = 2.0,
                       min_queries: int = 20) -> DataFrame:
    """Dates whose zero-result rate exceeds ``factor`` times the pooled rate of the prior days."""
    daily = daily_zero_counts(queries)
    prior = Window.orderBy(F.unix_date("query_date")).rangeBetween(-days, -1)
    with_base = (daily
                 .withColumn("_t", F.sum("total_queries").over(prior))
                 .withColumn("_z", F.sum("zero_result_queries").over(prior))
                 .withColumn("zero_rate", F.col("zero_result_queries") / F.col("total_queries"))
                 .withColumn("baseline_rate", F.when(F.col("_t") > 0, F.col("_z") / F.col("_t"))))
    return (
        with_base.where((F.col("total_queries") >= min_queries)
                        & F.col("baseline_rate").isNotNull()
                        & (F.col("zero_rate") > factor * F.col("baseline_rate")))
        .select("query_date", "total_queries", "zero_result_queries", "zero_rate", "baseline_rate")
        .orderBy("query_date")
    )


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, date_col: str = "query_date",
               keys: dict[str, list] | None = None) -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive, times every listed key value.

    Built with generators (``sequence`` + ``explode``), not joins; empty
    when ``end`` is before ``start``.
    """
    n_days = (end - start).days
    base = spark.range(1).select(
        F.explode(F.sequence(F.lit(0), F.lit(n_days))).alias("_i")) if n_days >= 0 \
        else spark.range(0).select(F.lit(0).alias("_i"))
    spine = base.select(F.date_add(F.lit(start), F.col("_i")).alias(date_col))
    for name, values in (keys or {}).items():
        spine = spine.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    return spine


def daily_date_spine(queries: DataFrame, start: dt.date, end: dt.date,
                     categories: tuple[str, ...]) -> DataFrame:
    """A gap-free daily series per category: zero counts where nothing happened."""
    spark = queries.sparkSession
    # Bounds on the stored time, so that the scan skips files and row groups outside the range.
    first, after = (dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in (start, end + dt.timedelta(days=1)))
    within = queries.where(F.col("query_category").isin(*categories)
                           & (F.col("submitted_at") >= F.lit(first)) & (F.col("submitted_at") < F.lit(after)))
    q = distinct_queries(within, "submitted_at", "result_count", "query_category")
    counts = (q.withColumn("query_date", utc_date(F.col("submitted_at")))
              .groupBy("query_date", "query_category")
              .agg(F.count(F.lit(1)).alias("queries"),
                   F.count_if(F.col("result_count") == 0).alias("zero_result_queries")))
    spine = date_spine(spark, start, end, keys={"query_category": list(categories)})
    return (
        spine.join(counts, ["query_date", "query_category"], "left")
        .select("query_date", "query_category",
                F.coalesce("queries", F.lit(0)).alias("queries"),
                F.coalesce("zero_result_queries", F.lit(0)).alias("zero_result_queries"))
        .withColumn("zero_rate", safe_divide(F.col("zero_result_queries"), F.col("queries")))
        .orderBy("query_date", "query_category")
    )
