"""Jobs of ``(spark, root)`` for staging and the marts.

Each job stores its tables in a new folder under the session's checkpoint
folder (``spark.checkpoint.dir``), seeds the marts from the snapshot's
prior mart tables where it has them, runs, and returns the stored result
read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from querylens import schemas
from querylens.operators import marts as mart_ops
from querylens.plans import nightly
from querylens.plans.params import BACKFILL_FIRST, BACKFILL_LAST, NIGHTLY_RUN_DATE, REFRESH_SINCE
from querylens.session import fresh_work_dir
from querylens.sources import LogTables


def _setup(spark: SparkSession, root: str, purpose: str, seed: bool = True):
    tables = LogTables(spark, root)
    target = nightly.MartStore(fresh_work_dir(spark, purpose))
    if seed:
        nightly.seed_marts(spark, target, tables.read("summary_prior"),
                           tables.read("top_queries_prior"))
    return tables, target


def stage_query_events(spark: SparkSession, root: str) -> DataFrame:
    """Build and store staging by day; return it read back."""
    tables, target = _setup(spark, root, "staging", seed=False)
    nightly.build_staging(spark, tables, target)
    return nightly.read_staging(spark, target).select(*mart_ops.STAGING_COLUMNS)


def daily_summary_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the per-day summary of the whole log into the prior daily summary mart."""
    tables, target = _setup(spark, root, "daily-summary")
    nightly.build_staging(spark, tables, target)
    nightly.upsert_daily_summary(spark, target, nightly.read_staging(spark, target))
    return nightly.read_mart(spark, target.daily_summary, schemas.DAILY_SUMMARY)


def top_queries_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the trailing-week top 1000 texts into the prior top-queries mart."""
    tables, target = _setup(spark, root, "top-queries")
    window_start = NIGHTLY_RUN_DATE - dt.timedelta(days=nightly.TOP_QUERIES_DAYS)
    nightly.build_staging(spark, tables, target, since=window_start)
    nightly.upsert_top_queries(spark, target, nightly.read_staging(spark, target),
                               NIGHTLY_RUN_DATE)
    return nightly.read_mart(spark, target.top_queries, schemas.TOP_QUERIES)


def device_breakdown_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge per-day device and platform figures into an empty device mart."""
    tables, target = _setup(spark, root, "device", seed=False)
    nightly.build_staging(spark, tables, target)
    nightly.upsert_device_breakdown(spark, target, nightly.read_staging(spark, target))
    return nightly.read_mart(spark, target.device_breakdown, schemas.DEVICE_BREAKDOWN)


def daily_ctr_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store the per-day, per-text click-through and return it."""
    tables, target = _setup(spark, root, "daily-ctr", seed=False)
    nightly.refresh_daily_ctr(spark, tables, target)
    return spark.read.parquet(target.daily_ctr)


def incremental_summary_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the daily summary from the refresh start date and merge it into the prior mart."""
    tables, target = _setup(spark, root, "refresh")
    nightly.refresh_daily_summary(spark, tables, target, REFRESH_SINCE)
    return nightly.read_mart(spark, target.daily_summary, schemas.DAILY_SUMMARY)


def top_queries_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the top-queries mart for every run date of the snapshot."""
    tables, target = _setup(spark, root, "backfill")
    nightly.backfill_top_queries(spark, tables, target, BACKFILL_FIRST, BACKFILL_LAST)
    return nightly.read_mart(spark, target.top_queries, schemas.TOP_QUERIES)


def nightly_marts_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the nightly job once and return its audit row."""
    tables, target = _setup(spark, root, "nightly")
    audit = nightly.run_nightly(spark, tables, target, NIGHTLY_RUN_DATE)
    return spark.createDataFrame(audit.collect(), schemas.PIPELINE_RUNS)


def nightly_incremental_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the nightly job for the dates from the refresh start date on; return the rows of all three marts."""
    tables, target = _setup(spark, root, "nightly-since")
    nightly.run_nightly(spark, tables, target, NIGHTLY_RUN_DATE, since=REFRESH_SINCE)
    return nightly.mart_rows(spark, target)


def rerun_after_failure(spark: SparkSession, root: str) -> DataFrame:
    """Recovery drill: stop the nightly job between the phases of a mart write, restart it.

    Returns the daily summary mart after the restart.
    """
    tables, target = _setup(spark, root, "recovery")
    nightly.run_nightly(spark, tables, target, NIGHTLY_RUN_DATE, stop_after="daily_summary.staged")
    nightly.run_nightly(spark, tables, target, NIGHTLY_RUN_DATE)
    return nightly.read_mart(spark, target.daily_summary, schemas.DAILY_SUMMARY)


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rollup of the enriched log, which is not stored for it."""
    t = LogTables(spark, root)
    return mart_ops.monthly_summary(
        mart_ops.stage_query_events(t.queries, t.sessions, t.users, t.click_events))


