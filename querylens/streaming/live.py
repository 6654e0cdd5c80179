"""Live jobs over the query and click streams.

Every job takes the source folder, a target folder for its stored tables
and a checkpoint folder for its progress; started again with the same
checkpoint it resumes where it stopped and never writes a row twice. No
job drops rows for lateness, so state that identifies repeats is kept for
as long as the stream runs (in RocksDB, off the JVM heap).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens import schemas
from querylens.functions import rounded_ratio, utc_date, utc_hour
from querylens.operators import marts
from querylens.operators.common import materialize
from querylens.operators.derive import join_sessions, sessionize
from querylens.sources import store
from querylens.streaming import state
from querylens.streaming.sources import Changelog, read_stream, run_to_end, to_changelog

SESSION_COLUMNS = ("session_key", "started_at", "ended_at", "query_count")


@dataclass(frozen=True)
class LiveStore:
    """Stored tables and checkpoints of the live jobs under one folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def ingest_distinct(spark: SparkSession, source_root: str, name: str, key: str, target: LiveStore,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct ``key`` of a table's stream once to a stored table; return it."""
    rows = read_stream(spark, source_root, name, max_files_per_trigger).dropDuplicates([key])
    query = (rows.writeStream.format("parquet").outputMode("append")
             .option("path", target.table(name))
             .option("checkpointLocation", target.checkpoint(f"{name}_ingest"))
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.schema(schemas.TABLES[name]).parquet(target.table(name))


def zero_result_daily(spark: SparkSession, source_root: str, target: LiveStore,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Live per-day query and zero-result counts; late rows update their own day."""
    q = read_stream(spark, source_root, "queries", max_files_per_trigger).dropDuplicates(["query_id"])
    counts = q.groupBy(utc_date(F.col("submitted_at")).alias("query_date")).agg(
        F.count(F.lit(1)).alias("total_queries"),
        F.count_if(F.col("result_count") == 0).alias("zero_result_queries"))
    log = Changelog(target.table("zero_result_daily"), ["query_date"])
    run_to_end(to_changelog(counts, log, target.checkpoint("zero_result_daily")))
    return (log.latest(spark)
            .withColumn("zero_result_rate_pct",
                        rounded_ratio(F.col("zero_result_queries"), F.col("total_queries"), 2, 100, 5))
            .orderBy(F.desc("query_date")))


def hourly_volume(spark: SparkSession, source_root: str, target: LiveStore,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Live volume, zero-result count and mean latency per fixed UTC hour."""
    q = read_stream(spark, source_root, "queries", max_files_per_trigger).dropDuplicates(["query_id"])
    hours = q.groupBy(utc_hour(F.col("submitted_at")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_if(F.col("result_count") == 0).alias("zero_result_queries"),
        F.avg("response_time_ms").alias("avg_response_time_ms"))
    log = Changelog(target.table("hourly_volume"), ["window_start"])
    run_to_end(to_changelog(hours, log, target.checkpoint("hourly_volume")))
    return log.latest(spark).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "queries", "zero_result_queries", "avg_response_time_ms").orderBy("window_start")


def _searches(spark: SparkSession, source_root: str, max_files: int | None,
              queries: DataFrame | None = None) -> DataFrame:
    q = queries if queries is not None else read_stream(spark, source_root, "queries", max_files)
    c = read_stream(spark, source_root, "click_events", max_files)
    return state.queries_with_clicks(q, c)


def live_kpis(spark: SparkSession, source_root: str, target: LiveStore,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Live headline counts; each batch stores one row of changes, the counts are their sum."""
    deltas = state.kpi_changes(_searches(spark, source_root, max_files_per_trigger))
    path = target.table("live_kpis")

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        summed = batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in batch.columns])
        (summed.withColumn("_batch", F.lit(batch_id).cast("long")).coalesce(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch").parquet(path))

    query = (deltas.writeStream.outputMode("update").foreachBatch(store_batch)
             .option("checkpointLocation", target.checkpoint("live_kpis"))
             .trigger(availableNow=True).start())
    run_to_end(query)
    totals = spark.read.parquet(path).agg(*[F.coalesce(F.sum(f"d_{n}"), F.lit(0)).alias(o) for n, o in [
        ("queries", "total_queries"), ("clicks", "total_clicks"), ("clicked", "clicked_queries"),
        ("zero", "zero_result_queries"), ("abandoned", "abandoned_queries")]])
    return totals


def click_attribution(spark: SparkSession, source_root: str, target: LiveStore,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Per query: clicks within 30 minutes of the search, later clicks, first prompt click."""
    rows = state.click_times(_searches(spark, source_root, max_files_per_trigger))
    log = Changelog(target.table("click_attribution"), ["query_id"])
    run_to_end(to_changelog(rows, log, target.checkpoint("click_attribution")))
    return log.latest(spark).select("query_id", "prompt_clicks", "late_clicks", "first_click_at")


def daily_summary(spark: SparkSession, source_root: str, sessions: DataFrame, users: DataFrame,
                  target: LiveStore, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live daily summary: per-query state feeds a by-date summary table.

    Queries are joined to the session and user tables as they arrive
    (stream-static joins; unmatched queries drop, as in staging). Each batch
    stores the changed per-query rows by date, then recomputes exactly the
    dates it touched from the current per-query rows and merges them into
    the stored summary, so distinct counts and the p95 stay exact.
    """
    q = read_stream(spark, source_root, "queries", max_files_per_trigger)
    q = (q.join(sessions.select("session_id").distinct(), "session_id")
         .join(users.select("user_id").distinct(), "user_id"))
    rows = (_searches(spark, source_root, max_files_per_trigger, queries=q).where(F.col("query").isNotNull())
            .select("query_id", utc_date(F.col("query.submitted_at")).alias("query_day"),
                    *(f"query.{c}" for c in state.QUERY_FIELDS if c != "submitted_at"),
                    F.size("clicks").cast("bigint").alias("click_count")))
    log = Changelog(target.table("daily_summary_queries"), ["query_id"], ["query_day"])
    summary_path = target.table("daily_summary")

    def refresh_days(batch: DataFrame, batch_id: int) -> None:
        written = spark.read.parquet(log.path).where(F.col("_batch") == batch_id)
        days = [r[0] for r in written.select("query_day").distinct().collect()]
        if not days:
            return
        current = log.latest(spark, where=F.col("query_day").isin(days))
        stg = current.select(
            F.col("query_day").alias("query_date"), "user_id", "session_id",
            "response_time_ms", "is_reformulation", "click_count",
            F.coalesce(F.col("result_count") == 0, F.lit(False)).alias("is_zero_result"),
            F.coalesce((F.col("result_count") > 0) & (F.col("click_count") == 0), F.lit(False))
            .alias("is_abandoned"))
        store.upsert(spark, summary_path, marts.daily_summary(stg), ["summary_date"],
                     ["summary_date"], schemas.DAILY_SUMMARY)

    run_to_end(to_changelog(rows, log, target.checkpoint("daily_summary"), after_batch=refresh_days))
    return spark.read.schema(schemas.DAILY_SUMMARY).parquet(summary_path) \
        .select(*schemas.DAILY_SUMMARY.fieldNames())


def live_sessions(spark: SparkSession, source_root: str, target: LiveStore,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Activity sessions per user, kept current as queries arrive in any order.

    What is stored are sessions cut at midnight UTC: at most 48 per user and day, as they lie
    over half an hour apart. Each batch turns its new queries into such sessions and joins
    them with the stored ones of the same user and day, so a late query can join, extend or
    merge sessions and no earlier query is read again. Reading joins them across midnight.
    """
    q = (read_stream(spark, source_root, "queries", max_files_per_trigger)
         .where(F.col("user_id").isNotNull())
         .select("query_id", "user_id", "submitted_at").dropDuplicates(["query_id"]))
    log = Changelog(target.table("sessions"), ["user_id", "day"], ["day"])

    def add(batch: DataFrame, batch_id: int) -> None:
        by_day = batch.select("query_id", "submitted_at", F.struct("user_id", utc_date(F.col("submitted_at")).alias("day")).alias("user_day"))
        new = materialize(sessionize(by_day, key="user_day").select("user_day.*", *SESSION_COLUMNS), "new-sessions")
        days = [r.day for r in new.select("day").distinct().collect()]
        if not days:
            return
        if log.exists(spark):
            touched = new.select("user_id", "day").distinct()
            stored = log.latest(spark, where=F.col("day").isin(days), before=batch_id)
            new = new.unionByName(stored.join(touched, ["user_id", "day"], "left_semi"))
        log.write_batch(join_sessions(new, "user_id", "day"), batch_id)

    run_to_end(q.writeStream.outputMode("update").foreachBatch(add)
               .option("checkpointLocation", target.checkpoint("sessions")).trigger(availableNow=True).start())
    if not log.exists(spark):
        return spark.createDataFrame([], "user_id bigint, session_key bigint, started_at timestamp, "
                                         "ended_at timestamp, query_count bigint")
    return join_sessions(log.latest(spark), "user_id").select("user_id", *SESSION_COLUMNS)
