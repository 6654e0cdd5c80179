"""The nightly pipeline: staging, three upserted marts and an audit log.

Staging is written once, partitioned by query date, and read back; the
marts are aggregated from that one stored snapshot, so all three see the
same rows and the expensive joins run once. Every write is a two-phase
partition replacement (:mod:`querylens.sources.store`), so a run stopped
at any point can simply be started again: pending writes are committed
first and each mart ends exactly as after one clean run.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from querylens import schemas
from querylens.operators import marts
from querylens.sources import store
from querylens.sources.tables import LogTables

PIPELINE_NAME = "daily_search_summary"

# The daily marts hold a handful of rows per date, so they are stored by month:
# an upsert rewrites at most a month of rows and the table stays a few files.
_MONTH = StructField("summary_month", DateType(), True)
DAILY_SUMMARY_BY_MONTH = StructType(schemas.DAILY_SUMMARY.fields + [_MONTH])
DEVICE_BREAKDOWN_BY_MONTH = StructType(schemas.DEVICE_BREAKDOWN.fields + [_MONTH])


def _by_month(df: DataFrame) -> DataFrame:
    return df.withColumn("summary_month", F.trunc(F.col("summary_date"), "month"))


STEPS = ("staging", "daily_summary", "top_queries", "device_breakdown")
TOP_QUERIES_DAYS = 7


@dataclass(frozen=True)
class MartStore:
    """Locations of the stored tables under one folder."""

    root: str

    @property
    def staging(self) -> str:
        return f"{self.root}/stg_query_events"

    @property
    def daily_summary(self) -> str:
        return f"{self.root}/mart_daily_search_summary"

    @property
    def top_queries(self) -> str:
        return f"{self.root}/mart_top_queries"

    @property
    def device_breakdown(self) -> str:
        return f"{self.root}/mart_daily_device_breakdown"

    @property
    def daily_ctr(self) -> str:
        return f"{self.root}/mv_daily_ctr"

    @property
    def runs(self) -> str:
        return f"{self.root}/pipeline_runs"


def _cast_to(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def seed_marts(spark: SparkSession, target: MartStore, summary_prior: DataFrame | None = None,
               top_queries_prior: DataFrame | None = None) -> None:
    """Load existing mart contents into an empty store (no-op for marts already stored)."""
    if summary_prior is not None and not store.has_rows_or_pending(spark, target.daily_summary):
        store.replace_partitions(spark, target.daily_summary,
                                 _by_month(_cast_to(summary_prior, schemas.DAILY_SUMMARY)),
                                 ["summary_month"], DAILY_SUMMARY_BY_MONTH, direct_if_new=False)
    if top_queries_prior is not None and not store.has_rows_or_pending(spark, target.top_queries):
        store.replace_partitions(spark, target.top_queries,
                                 _cast_to(top_queries_prior.dropDuplicates(
                                     ["query_text_normalized", "window_start"]), schemas.TOP_QUERIES),
                                 ["window_start"], schemas.TOP_QUERIES, direct_if_new=False)


def staging_schema(spark: SparkSession):
    return marts.stage_query_events(*[spark.createDataFrame([], s) for s in (
        schemas.QUERIES, schemas.SESSIONS, schemas.USERS, schemas.CLICK_EVENTS)]).schema


def build_staging(spark: SparkSession, tables: LogTables, target: MartStore,
                  since: dt.date | None = None, commit: bool = True) -> int:
    """Rebuild the staging dates present in the log (from ``since`` on); returns rows written.

    Dates before ``since`` are neither read (the filter reaches the scan)
    nor touched on storage.
    """
    queries = tables.queries
    if since is not None:
        start = dt.datetime.combine(since, dt.time(0), tzinfo=dt.timezone.utc)
        queries = queries.where(F.col("submitted_at") >= F.lit(start))
    stg = marts.stage_query_events(queries, tables.sessions, tables.users, tables.click_events)
    seen = Observation("staging")
    observed = stg.observe(seen, F.count(F.lit(1)).alias("rows"))
    store.replace_partitions(spark, target.staging, observed, ["query_date"],
                             staging_schema(spark), commit=commit)
    return int(seen.get.get("rows", 0))


def read_staging(spark: SparkSession, target: MartStore, since: dt.date | None = None) -> DataFrame:
    stg = spark.read.schema(staging_schema(spark)).parquet(target.staging)
    if since is not None:
        stg = stg.where(F.col("query_date") >= F.lit(since))
    return stg


def upsert_daily_summary(spark: SparkSession, target: MartStore, stg: DataFrame,
                         commit: bool = True) -> None:
    store.upsert(spark, target.daily_summary, _by_month(marts.daily_summary(stg)), ["summary_date"],
                 ["summary_month"], DAILY_SUMMARY_BY_MONTH, commit=commit)


def upsert_top_queries(spark: SparkSession, target: MartStore, stg: DataFrame, as_of: dt.date,
                       days: int = TOP_QUERIES_DAYS, k: int = 1000, commit: bool = True) -> None:
    window_start = as_of - dt.timedelta(days=days)
    top = marts.top_queries_window(stg, window_start, as_of, k)
    store.upsert(spark, target.top_queries, top, ["query_text_normalized", "window_start"],
                 ["window_start"], schemas.TOP_QUERIES, keep_on_match=["window_end"], commit=commit)


def upsert_device_breakdown(spark: SparkSession, target: MartStore, stg: DataFrame,
                            commit: bool = True) -> None:
    store.upsert(spark, target.device_breakdown, _by_month(marts.device_breakdown(stg)),
                 ["summary_date", "device_type", "platform"], ["summary_month"],
                 DEVICE_BREAKDOWN_BY_MONTH, commit=commit)


def log_run(spark: SparkSession, target: MartStore, run_id: str, run_at: dt.datetime,
            rows: int, duration_ms: int, status: str, error: str | None) -> DataFrame:
    """Append one audit row and return it."""
    row = spark.createDataFrame(
        [(run_id, run_at, PIPELINE_NAME, rows, duration_ms, status, error)], schemas.PIPELINE_RUNS)
    store.append_rows(spark, target.runs, row)
    return row


def run_nightly(spark: SparkSession, tables: LogTables, target: MartStore, as_of: dt.date,
                stop_after: str | None = None, since: dt.date | None = None) -> DataFrame:
    """Run the nightly job and return its audit row.

    With ``since``, only the dates from then on are recomputed in the daily marts; the log is
    read from then or from the start of the top-queries window, whichever is earlier.
    ``stop_after`` names a step (one of :data:`STEPS`), or ``<step>.staged``
    to stop between the two phases of that step's write; the run is then
    logged as a ``failure``. A failing step is logged as ``failure`` with its
    error and re-raised.
    """
    run_id = uuid.uuid4().hex
    run_at = dt.datetime.now(dt.timezone.utc)
    started = time.monotonic()
    rows = 0
    status, error = "success", None
    window_start = as_of - dt.timedelta(days=TOP_QUERIES_DAYS)
    first_read = min(since, window_start) if since else None

    def elapsed() -> int:
        return max(0, int((time.monotonic() - started) * 1000))

    try:
        for step in STEPS:
            commit = stop_after != f"{step}.staged"
            if step == "staging":
                rows = build_staging(spark, tables, target, since=first_read, commit=commit)
            else:
                stg = read_staging(spark, target, since=window_start if step == "top_queries" else since)
                if step == "daily_summary":
                    upsert_daily_summary(spark, target, stg, commit=commit)
                elif step == "top_queries":
                    upsert_top_queries(spark, target, stg, as_of, commit=commit)
                else:
                    upsert_device_breakdown(spark, target, stg, commit=commit)
            if stop_after in (step, f"{step}.staged"):
                status, error = "failure", f"stopped at {stop_after}"
                break
    except Exception as exc:
        log_run(spark, target, run_id, run_at, rows, elapsed(), "failure", str(exc))
        raise
    return log_run(spark, target, run_id, run_at, rows, elapsed(), status, error)


def refresh_daily_summary(spark: SparkSession, tables: LogTables, target: MartStore,
                          since: dt.date) -> None:
    """Recompute whole days from ``since`` on, late clicks and late rows included, and merge them."""
    build_staging(spark, tables, target, since=since)
    upsert_daily_summary(spark, target, read_staging(spark, target, since=since))


def backfill_top_queries(spark: SparkSession, tables: LogTables, target: MartStore,
                         first: dt.date, last: dt.date, days: int = 7, k: int = 1000) -> None:
    """Compute the top-queries window of every run date in ``[first, last]`` and merge them all."""
    since = first - dt.timedelta(days=days)
    build_staging(spark, tables, target, since=since)
    windows = marts.top_queries_backfill_windows(read_staging(spark, target, since=since),
                                                 first, last, days, k)
    store.upsert(spark, target.top_queries, windows, ["query_text_normalized", "window_start"],
                 ["window_start"], schemas.TOP_QUERIES, keep_on_match=["window_end"])


def refresh_daily_ctr(spark: SparkSession, tables: LogTables, target: MartStore) -> None:
    """Rewrite the stored per-day, per-text click-through from the whole log."""
    store.overwrite_table(spark, target.daily_ctr,
                          marts.daily_ctr(tables.queries, tables.click_events))


def read_mart(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored mart with the given columns (partition helper columns left out)."""
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def mart_rows(spark: SparkSession, target: MartStore) -> DataFrame:
    """Every row of the three marts in one table: its keys, number of queries and click-through.

    Keys that a mart does not have are NULL.
    """
    parts = [("daily_summary", read_mart(spark, target.daily_summary, schemas.DAILY_SUMMARY), "summary_date", "total_queries", "overall_ctr"),
             ("device_breakdown", read_mart(spark, target.device_breakdown, schemas.DEVICE_BREAKDOWN), "summary_date", "query_count", "ctr"),
             ("top_queries", read_mart(spark, target.top_queries, schemas.TOP_QUERIES), "window_start", "search_volume", "ctr")]
    keys = ("query_text_normalized", "device_type", "platform")
    return reduce(DataFrame.unionByName, [rows.select(
        F.lit(name).alias("mart"), F.col(date).alias("mart_date"),
        *((F.col(k) if k in rows.columns else F.lit(None).cast("string")).alias(k) for k in keys),
        F.col(volume).cast("bigint").alias("queries"), F.col(ctr).cast("decimal(5,4)").alias("ctr"))
        for name, rows, date, volume, ctr in parts])
