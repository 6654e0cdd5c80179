"""Stored daily results are refreshed for the days that new log rows touch, and for no others."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.functions import utc_date
from querylens.operators import marts
from querylens.operators.common import materialize
from querylens.plans.params import FIRST_LOAD_END
from querylens.session import fresh_work_dir
from querylens.sources import LogTables, store


@dataclass(frozen=True)
class LogRows:
    """Rows of the query and click logs that were loaded together."""

    queries: DataFrame
    clicks: DataFrame

    def union(self, other: LogRows) -> LogRows:
        return LogRows(self.queries.unionByName(other.queries), self.clicks.unionByName(other.clicks))


@dataclass(frozen=True)
class DailyResults:
    """Three stored results, each partitioned by its date."""

    root: str

    @property
    def ctr(self) -> str:
        return f"{self.root}/daily_ctr"

    @property
    def summary(self) -> str:
        return f"{self.root}/daily_summary"

    @property
    def devices(self) -> str:
        return f"{self.root}/device_breakdown"


def changed_days(arrived: LogRows, known: LogRows | None = None) -> DataFrame:
    """The UTC dates (query_date) that get a new query or a new click on one of their queries.

    Rows that were ``known`` before change nothing, nor do clicks on unknown queries.
    """
    queries, clicks, every = arrived.queries.select("query_id", "submitted_at"), arrived.clicks.select("click_id", "query_id"), arrived.queries
    if known is not None:
        every = known.queries.unionByName(arrived.queries)
        queries = queries.join(known.queries.select("query_id"), "query_id", "left_anti")
        clicks = clicks.join(known.clicks.select("click_id"), "click_id", "left_anti")
    clicked = every.select("query_id", "submitted_at").join(clicks.select("query_id"), "query_id", "left_semi")
    return queries.unionByName(clicked).select(utc_date(F.col("submitted_at")).alias("query_date")).distinct()


def refresh_days(spark: SparkSession, target: DailyResults, sessions: DataFrame, users: DataFrame,
                 arrived: LogRows, known: LogRows | None = None) -> DataFrame:
    """Recompute the stored results of the days that ``arrived`` changes; returns these days.

    Each of them is recomputed from all its rows, known and arrived, so late clicks count on
    the day of their query. Other days are neither computed nor written. After a stop, the
    same call again completes the refresh. The log only grows: rows are never taken back.
    """
    days = materialize(changed_days(arrived, known), "changed-days")
    first, last = days.agg(F.min("query_date"), F.max("query_date")).first()
    if first is None:
        return days
    log = known.union(arrived) if known is not None else arrived
    # A day more on either side lets the scan skip files whatever the session's time zone.
    near = F.col("submitted_at").between(F.date_sub(F.lit(first), 1).cast("timestamp"), F.date_add(F.lit(last), 2).cast("timestamp"))
    queries = (log.queries.where(near).withColumn("query_date", utc_date(F.col("submitted_at")))
               .join(F.broadcast(days), "query_date", "left_semi").drop("query_date"))
    staged = materialize(marts.stage_query_events(queries, sessions, users, log.clicks), "changed-queries")
    for table, date, rows in ((target.ctr, "query_date", marts.daily_ctr(queries, log.clicks)),
                              (target.summary, "summary_date", marts.daily_summary(staged)),
                              (target.devices, "summary_date", marts.device_breakdown(staged))):
        store.replace_partitions(spark, table, rows, [date], rows.schema)
    return days


def refresh_changed_days(spark: SparkSession, root: str) -> DataFrame:
    """Load the log in two parts, refresh only what the second one changes, and list every day.

    Per date of the query log: whether the second load changed it, the rows stored for it in
    the click-through and device results, its clicked queries and its clicks.
    """
    t = LogTables(spark, root)
    first = LogRows(t.queries.where(F.col("submitted_at") < F.lit(FIRST_LOAD_END)), t.click_events.where(F.col("clicked_at") < F.lit(FIRST_LOAD_END)))
    second = LogRows(t.queries.where(F.col("submitted_at") >= F.lit(FIRST_LOAD_END)), t.click_events.where(F.col("clicked_at") >= F.lit(FIRST_LOAD_END)))
    target = DailyResults(fresh_work_dir(spark, "daily-results"))
    refresh_days(spark, target, t.sessions, t.users, first)
    changed = refresh_days(spark, target, t.sessions, t.users, second, known=first)

    def stored(table: str, date: str, *figures) -> DataFrame:
        return spark.read.parquet(table).groupBy(F.col(date).alias("query_date")).agg(*figures)

    days = t.queries.select(utc_date(F.col("submitted_at")).alias("query_date")).distinct()
    return (days.join(changed.withColumn("changed", F.lit(True)), "query_date", "left")
            .join(stored(target.ctr, "query_date", F.count("*").alias("ctr_rows"), F.sum("clicked_queries").alias("clicked_queries")), "query_date", "left")
            .join(stored(target.devices, "summary_date", F.count("*").alias("device_rows")), "query_date", "left")
            .join(stored(target.summary, "summary_date", F.sum("total_clicks").alias("total_clicks")), "query_date", "left")
            .select("query_date", F.coalesce("changed", F.lit(False)).alias("changed"),
                    *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("ctr_rows", "device_rows", "clicked_queries")), "total_clicks"))
