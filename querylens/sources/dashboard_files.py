"""The dashboard's CSV files: writing the seven datasets and reading them back typed."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from querylens.operators import behaviour, dashboard, results
from querylens.sources import store

# Files of the dashboard in the order they are written, with their columns.
DASHBOARD_FILES = {
    "data_top_queries": "query_text_normalized STRING, searches BIGINT, ctr_pct DECIMAL(7,1), query_category STRING",
    "data_daily": "day DATE, queries BIGINT, zero_pct DECIMAL(4,1)",
    "data_position_bias": "position INT, shown BIGINT, clicks BIGINT, ctr_pct DECIMAL(6,1)",
    "data_dwell": "bucket STRING, clicks BIGINT",
    "data_depth": "depth INT, sessions BIGINT",
    "data_devices": "device_type STRING, queries BIGINT",
    "data_kpis": "total_queries BIGINT, overall_ctr DECIMAL(7,1), zero_result_rate DECIMAL(4,1), abandonment_rate DECIMAL(4,1)",
}

# RFC 4180 quoting: quote only when needed, double embedded quotes, keep spaces, NULL as empty.
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}

# In a file, an empty field is NULL and a quoted empty field is an empty text. The reader
# tells them apart by a marker for NULL that no field holds.
CSV_READ_OPTIONS = CSV_WRITE_OPTIONS | {"nullValue": "\u0000", "emptyValue": ""}


def dashboard_datasets(queries: DataFrame, results_df: DataFrame, clicks: DataFrame,
                       users: DataFrame, as_of: dt.datetime) -> dict[str, DataFrame]:
    """The seven datasets over one set of input DataFrames (one file listing, one snapshot)."""
    return {
        "data_top_queries": dashboard.dash_top_queries(queries, clicks),
        "data_daily": dashboard.dash_daily(queries, as_of),
        "data_position_bias": results.dash_position_bias(results_df, clicks),
        "data_dwell": behaviour.dash_dwell(clicks),
        "data_depth": dashboard.dash_session_depth(queries),
        "data_devices": dashboard.dash_devices(queries, users),
        "data_kpis": dashboard.dash_kpis(queries, clicks),
    }


def write_csv_file(spark: SparkSession, df: DataFrame, target_file: str) -> None:
    """Write a small, ordered result as one CSV file with a header at ``target_file``.

    Only for display-sized aggregates: the rows are gathered into a single
    task so that the file keeps the DataFrame's order.
    """
    folder = f"{target_file}.parts-{uuid.uuid4().hex[:8]}"
    df.coalesce(1).write.options(**CSV_WRITE_OPTIONS).mode("error").csv(folder)
    jvm = spark.sparkContext._jvm
    src_dir = jvm.org.apache.hadoop.fs.Path(folder)
    fs = src_dir.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    dest = jvm.org.apache.hadoop.fs.Path(target_file)
    if fs.exists(dest):
        fs.delete(dest, False)
    fs.rename(parts[0], dest)
    store.remove_own(spark, folder)


def export_dashboard(spark: SparkSession, queries: DataFrame, results_df: DataFrame,
                     clicks: DataFrame, users: DataFrame, out_dir: str,
                     as_of: dt.datetime) -> DataFrame:
    """Write ``<name>.csv`` for the seven datasets; return ``file, row_count`` per file."""
    written = []
    for name, df in dashboard_datasets(queries, results_df, clicks, users, as_of).items():
        write_csv_file(spark, df, f"{out_dir}/{name}.csv")
        written.append(name)
    counts = [(name, read_dashboard_csv(spark, out_dir, name).count()) for name in written]
    return spark.createDataFrame(counts, "file string, row_count bigint")


def read_dashboard_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One dashboard file read back with its declared types; empty lines are skipped."""
    return (spark.read.schema(DASHBOARD_FILES[name]).options(**CSV_READ_OPTIONS)
            .option("mode", "FAILFAST").option("multiLine", "true").csv(f"{folder}/{name}.csv")
            .dropna(how="all"))


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files with a header, typed by ``schema`` or by inference, without empty rows.

    Declaring the schema avoids an extra pass over the files to infer it.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path).dropna(how="all")
