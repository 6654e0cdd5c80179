"""Erasing users from a stored log: they go from all five tables, with all they did.

What must go follows from the users and sessions that are still stored. So the tables are
cleared from the far end, clicks first and users last: after a stop at any point, the same
call finds what is left and completes the job, and no list of erased ids is kept anywhere.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from querylens import schemas
from querylens.plans.params import ERASURE_CUTOFF
from querylens.session import fresh_work_dir
from querylens.sources import LogTables, store

# Every stored table is divided by a hash of this id. Only divisions with erased rows are rewritten.
DIVIDED_BY = {"click_events": "query_id", "search_results": "query_id", "queries": "query_id", "sessions": "user_id", "users": "user_id"}


@dataclass(frozen=True)
class StoredLog:
    """The five log tables under one folder, each in ``divisions`` parts."""

    spark: SparkSession
    root: str
    divisions: int = 16

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> StructType:
        return StructType(list(schemas.TABLES[name].fields)).add("division", "integer")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(self.path(name))

    def load(self, name: str, rows: DataFrame) -> None:
        """Store a table's rows, repeats included."""
        division = F.pmod(F.xxhash64(DIVIDED_BY[name]), F.lit(self.divisions)).cast("int")
        self.replace(name, rows.withColumn("division", division))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Store new rows for the divisions in ``rows``. Divisions are few, so whole rows are not shuffled for them."""
        store.replace_partitions(self.spark, self.path(name), rows, ["division"], self.schema(name), gather=False)


def _marked(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows``, with ``erased`` also set where ``key`` is among ``ids``."""
    hit = ids.select(key).where(F.col(key).isNotNull()).distinct().withColumn("hit", F.lit(True))
    return rows.join(hit, key, "left").withColumn("erased", F.col("erased") | F.col("hit").isNotNull()).drop("hit")


def _to_erase(log: StoredLog, name: str, cutoff: dt.datetime) -> DataFrame:
    """The rows of a table with a flag ``erased``."""
    rows = log.read(name).withColumn("erased", F.lit(False))
    recent = log.read("sessions").where(F.col("started_at") >= F.lit(cutoff)).select("user_id")
    expired = log.read("users").where("user_type = 'anonymous'").select("user_id").join(recent, "user_id", "left_anti")
    if name in ("users", "sessions"):
        return _marked(rows, expired, "user_id")
    sessions = log.read("sessions").select("session_id", "user_id").join(expired, "user_id", "left_semi")
    if name == "queries":
        return _marked(_marked(rows, expired, "user_id"), sessions, "session_id")
    queries = _to_erase(log, "queries", cutoff).where("erased").select("query_id")
    marked = _marked(rows, queries, "query_id")
    return _marked(marked, expired, "user_id") if name == "click_events" else marked


def erase_expired(log: StoredLog, cutoff: dt.datetime) -> DataFrame:
    """Erase anonymous users without a session since ``cutoff``, their sessions, queries, results and clicks.

    Returns, per table, its rows before, erased and kept by this call. All other rows stay
    as they are, repeats and rows without ids included.
    """
    spark, counts = log.spark, []
    for name in DIVIDED_BY:
        store.recover(spark, log.path(name), log.schema(name))
        nothing = spark.createDataFrame([], schemas.TABLES[name])
        # What a stopped write left behind may hold rows of users that expire now.
        for left in store.list_names(spark, f"{log.path(name)}/_staging"):
            nothing.write.mode("overwrite").parquet(f"{log.path(name)}/_staging/{left}")
        marked = _to_erase(log, name, cutoff)
        found = marked.groupBy("division").agg(F.count(F.lit(1)).alias("n"), F.count_if("erased").alias("gone")).collect()
        touched = [r.division for r in found if 0 < r.gone < r.n]
        if touched:
            kept = marked.where(F.col("division").isin(touched) & ~F.col("erased"))
            log.replace(name, kept.select(*log.schema(name).fieldNames()))
        # A division that loses all its rows has none to replace them with.
        for r in found:
            if r.gone == r.n:
                nothing.write.mode("overwrite").parquet(f"{log.path(name)}/division={r.division}")
        total, gone = sum(r.n for r in found), sum(r.gone for r in found)
        counts.append((name, total, gone, total - gone))
    return spark.createDataFrame(counts, "tbl string, rows_before bigint, rows_erased bigint, rows_kept bigint")


def erase_expired_users(spark: SparkSession, root: str) -> DataFrame:
    """Store a copy of the log and erase expired users from it."""
    source, log = LogTables(spark, root), StoredLog(spark, fresh_work_dir(spark, "erasure"))
    for name in DIVIDED_BY:
        log.load(name, source.read(name))
    return erase_expired(log, ERASURE_CUTOFF)
