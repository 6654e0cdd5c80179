"""Days of the query log are tested before they are published."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from querylens import schemas
from querylens.functions import utc_date
from querylens.operators.common import materialize
from querylens.operators.timeseries import zero_result_spikes
from querylens.session import fresh_work_dir
from querylens.sources import LogTables, store

# 'error' holds a day back, 'warning' is only reported and 'ignore' switches a test off.
SEVERITIES = {"missing_text": "error", "bad_results": "error", "unknown_user": "warning", "spike": "warning"}
# Largest share of a day's queries, in per cent, that may break a test on single queries.
TOLERATED_PCT = 1
PUBLISHED = StructType(list(schemas.QUERIES.fields)).add("query_date", "date")


def check_days(queries: DataFrame, users: DataFrame, severities: Mapping[str, str] | None = None) -> DataFrame:
    """Per UTC date, its queries, how many break each test, whether it is a spike, and its status.

    ``severities`` replaces entries of SEVERITIES. A day's status is 'fail' if a test of
    severity 'error' fails, else 'warn' if one of severity 'warning' does, else 'pass'.
    """
    levels = {**SEVERITIES, **(severities or {})}
    if unknown := levels.keys() - SEVERITIES.keys() or set(levels.values()) - {"error", "warning", "ignore"}:
        raise ValueError(f"unknown tests or severities: {sorted(unknown)}")
    q = queries.select("query_id", "query_text", "result_count", "user_id", utc_date(F.col("submitted_at")).alias("query_date"))
    # One row per day and user before users are looked up, so that a busy account is joined once a day.
    per_user = (q.distinct().groupBy("query_date", "user_id")
                .agg(F.count(F.lit(1)).alias("queries"), F.count_if(F.col("query_text").isNull()).alias("missing_text"),
                     F.count_if(F.col("result_count").isNull() | (F.col("result_count") < 0)).alias("bad_results")))
    known = users.select("user_id").distinct().withColumn("known", F.lit(True))
    days = (per_user.join(known, "user_id", "left").groupBy("query_date")
            .agg(*(F.sum(c).alias(c) for c in ("queries", "missing_text", "bad_results")),
                 F.sum(F.when(F.col("known").isNull(), F.col("queries")).otherwise(0)).alias("unknown_user")))
    spikes = zero_result_spikes(queries).select("query_date", F.lit(True).alias("spike"))
    failed = {name: F.col("spike") if name == "spike" else 100 * F.col(name) > TOLERATED_PCT * F.col("queries") for name in SEVERITIES}

    def any_failed(level: str):
        return F.greatest(F.lit(False), F.lit(False), *(failed[name] for name in SEVERITIES if levels[name] == level))
    return (days.join(spikes, "query_date", "left").withColumn("spike", F.coalesce("spike", F.lit(False)))
            .withColumn("status", F.when(any_failed("error"), "fail").when(any_failed("warning"), "warn").otherwise("pass")))


def publish_days(spark: SparkSession, queries: DataFrame, users: DataFrame, table: str,
                 severities: Mapping[str, str] | None = None) -> DataFrame:
    """Test all days of ``queries`` and replace those that do not fail in the stored ``table``; returns the tests.

    The table is partitioned by query_date and holds one row per query. A failing day keeps
    the rows that were published before. After a stop, the next call completes the write.
    """
    report = materialize(check_days(queries, users, severities), "tested-days")
    passed = report.where("status != 'fail'").select("query_date")
    content = (queries.withColumn("query_date", utc_date(F.col("submitted_at")))
               .join(passed, "query_date", "left_semi").repartition("query_id").distinct())
    if passed.isEmpty():
        store.recover(spark, table, PUBLISHED)
    else:
        store.replace_partitions(spark, table, content.select(*PUBLISHED.fieldNames()), ["query_date"], PUBLISHED)
    return report


def publish_tested_days(spark: SparkSession, root: str) -> DataFrame:
    """Test every day of the query log and publish those without errors to a new table."""
    t = LogTables(spark, root)
    return publish_days(spark, t.queries, t.users, f"{fresh_work_dir(spark, 'published')}/queries")
