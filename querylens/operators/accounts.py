"""Accounts that search at machine pace, and the log without them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querylens.functions import rounded_ratio
from querylens.functions.calendar import whole_periods
from querylens.operators.common import distinct_queries

HOUR_MICROS = 3_600_000_000
# More queries than this within an hour are not typed by a person.
HUMAN_PACE = 20


def automated_accounts(queries: DataFrame, human_pace: int = HUMAN_PACE) -> DataFrame:
    """Accounts with more than ``human_pace`` queries within some 60 minutes.

    Columns: user_id, peak_queries (the most within 60 minutes), queries, sessions and
    query_share of the whole log. The 60 minutes may start at any instant and end just before
    the same instant an hour later. They are counted per account and clock hour, with the next
    hour's rows beside them, so no task holds all rows of a busy account.
    """
    q = distinct_queries(queries, "user_id", "session_id", "submitted_at")
    at = F.unix_micros("submitted_at")
    instants = q.where(F.col("user_id").isNotNull()).groupBy("user_id", at.alias("at")).agg(F.count("*").alias("n"))
    hour = whole_periods(F.col("at"), HOUR_MICROS)
    following = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(0, HOUR_MICROS - 1)
    peaks = (instants.select("*", F.explode(F.array(hour, hour - 1)).alias("hour"))
             .withColumn("within", F.sum("n").over(following))
             .groupBy("user_id").agg(F.max("within").alias("peak_queries")).where(F.col("peak_queries") > human_pace))
    # Counted per session first, so that a busy account's sessions are not gathered row by row.
    totals = (q.groupBy("user_id", "session_id").agg(F.count("*").alias("n"))
              .groupBy("user_id").agg(F.sum("n").alias("queries"), F.count("session_id").alias("sessions")))
    whole = q.agg(F.count("*").alias("whole"))
    return (peaks.join(totals, "user_id").join(F.broadcast(whole))
            .select("user_id", "peak_queries", "queries", "sessions",
                    rounded_ratio(F.col("queries"), F.col("whole"), 4, 1, 5).alias("query_share")))


def without_accounts(queries: DataFrame, clicks: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The queries of all other users, unknown ones included, and all clicks but those on the accounts' queries.

    One row per query and click.
    """
    of_accounts = queries.join(accounts.select("user_id"), "user_id", "left_semi").select("query_id")
    return (queries.join(accounts.select("user_id"), "user_id", "left_anti").select(*queries.columns).repartition("query_id").distinct(),
            clicks.join(of_accounts, "query_id", "left_anti").select(*clicks.columns).repartition("click_id").distinct())
