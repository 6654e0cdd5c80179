"""Typed scans of the log tables.

Each table is read with its declared schema, so a scan never infers types
and Parquet column pruning and filter pushdown apply. Repeated deliveries
(rows sharing their id) are removed by the operators that need it, after
their filters, so that filters still reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from querylens import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: repeated deliveries of a row are identical copies.

    Hash-partitions on ``key`` once; joins and aggregations on the same key
    downstream reuse that partitioning without another shuffle. Map-side
    partial de-duplication is skipped on purpose: copies are rare, so it
    would only cost memory.
    """
    return df.repartition(key).distinct()


@dataclass(frozen=True)
class LogTables:
    """The tables of one log snapshot under a root folder."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def users(self) -> DataFrame:
        return self.read("users")

    @property
    def sessions(self) -> DataFrame:
        return self.read("sessions")

    @property
    def queries(self) -> DataFrame:
        return self.read("queries")

    @property
    def search_results(self) -> DataFrame:
        return self.read("search_results")

    @property
    def click_events(self) -> DataFrame:
        return self.read("click_events")
