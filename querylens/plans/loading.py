"""Jobs of ``(spark, root)`` that load, lay out and export the log.

Each job writes into a new folder under the session's checkpoint folder
and returns what it stored, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.operators import accounts
from querylens.operators.common import materialize
from querylens.plans.params import DASHBOARD_AS_OF
from querylens.session import fresh_work_dir
from querylens.sources import LogTables, dashboard_files, ingest


def ingest_raw_log(spark: SparkSession, root: str) -> DataFrame:
    """Load the five raw tables into stored tables; return per-table row counts."""
    return ingest.ingest_raw_log(spark, root, fresh_work_dir(spark, "ingest"))


def clean_and_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Store clean queries and clicks and return the quarantine of invalid rows."""
    t = LogTables(spark, root)
    out = ingest.clean_and_quarantine(spark, t.queries, t.click_events, t.sessions,
                                      t.search_results, fresh_work_dir(spark, "quarantine"))
    return spark.read.parquet(out.quarantine)


def partitioned_log_layout(spark: SparkSession, root: str) -> DataFrame:
    """Store the queries log by day, clustered by text; return it read back."""
    target = f"{fresh_work_dir(spark, 'layout')}/queries_by_day"
    ingest.write_partitioned_log(LogTables(spark, root).queries, target)
    return ingest.read_partitioned_log(spark, target)


def dashboard_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven dashboard CSV files from one read of the log; return rows per file."""
    t = LogTables(spark, root)
    return dashboard_files.export_dashboard(spark, t.queries, t.search_results, t.click_events,
                                            t.users, fresh_work_dir(spark, "dashboard"),
                                            DASHBOARD_AS_OF)


def read_dashboard_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the dashboard, read every file back typed, and report what was read.

    One row per file: ``file``, ``rows`` and ``columns`` as read back, and
    ``null_cells``, the empty fields in it.
    """
    t = LogTables(spark, root)
    out = fresh_work_dir(spark, "dashboard-read")
    dashboard_files.export_dashboard(spark, t.queries, t.search_results, t.click_events, t.users,
                                     out, DASHBOARD_AS_OF)
    parts = []
    for name in dashboard_files.DASHBOARD_FILES:
        df = dashboard_files.read_dashboard_csv(spark, out, name)
        nulls = sum((F.col(c).isNull().cast("long") for c in df.columns), F.lit(0))
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("null_cells"))
                     .select(F.lit(name).alias("file"), "rows",
                             F.lit(len(df.columns)).cast("bigint").alias("columns"),
                             F.coalesce("null_cells", F.lit(0)).alias("null_cells")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def automated_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Find accounts that search at machine pace and store the queries and clicks of all others."""
    t = LogTables(spark, root)
    found = materialize(accounts.automated_accounts(t.queries), "automated-accounts")
    target = fresh_work_dir(spark, "log-of-people")
    for name, rows in zip(("queries", "click_events"), accounts.without_accounts(t.queries, t.click_events, found)):
        rows.write.parquet(f"{target}/{name}.parquet")
    return found
