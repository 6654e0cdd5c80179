"""Weekly cohort retention of users by the week they were first seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.functions import rounded_ratio, utc_date, week_start


def _user_cohorts(users: DataFrame) -> DataFrame:
    return users.select("user_id", week_start(utc_date(F.col("first_seen_at"))).alias("cohort_week"))


def _active_weeks(queries: DataFrame) -> DataFrame:
    """Distinct (user, Monday week) pairs with a search.

    Repeated rows do not matter for a distinct pair, so no de-duplication
    by query id is needed; partial aggregation collapses heavy accounts.
    """
    return (queries.where(F.col("user_id").isNotNull())
            .select("user_id", week_start(utc_date(F.col("submitted_at"))).alias("week"))
            .distinct())


def _pairings(users: DataFrame, queries: DataFrame) -> DataFrame:
    cohorts = _user_cohorts(users)
    weeks = _active_weeks(queries)
    cond = (cohorts["user_id"] == weeks["user_id"]) & (weeks["week"] >= cohorts["cohort_week"])
    return (cohorts.join(weeks, cond, "left")
            .select(cohorts["user_id"], "cohort_week", "week",
                    (F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int")
                    .alias("weeks_since_cohort")))


def cohort_retention(users: DataFrame, queries: DataFrame) -> DataFrame:
    """Share of each weekly cohort that searched in each later week.

    Cohort size counts every user of the cohort; a cohort without any
    activity gets one row with NULL ``weeks_since_cohort`` and 0 retained.
    """
    pairs = _pairings(users, queries)
    sizes = _user_cohorts(users).groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (pairs.where(F.col("week").isNotNull())
              .groupBy("cohort_week", "weeks_since_cohort")
              .agg(F.count(F.lit(1)).alias("retained_users")))
    idle = (sizes.join(active.select("cohort_week").distinct(), "cohort_week", "left_anti")
            .select("cohort_week", F.lit(None).cast("int").alias("weeks_since_cohort"),
                    F.lit(0).cast("bigint").alias("retained_users")))
    rows = active.unionByName(idle).join(sizes, "cohort_week")
    return (
        rows.select("cohort_week", "weeks_since_cohort", "cohort_size", "retained_users",
                    rounded_ratio(F.col("retained_users"), F.col("cohort_size"), 2, 100, 5)
                    .alias("retention_rate_pct"))
        .orderBy("cohort_week", F.asc_nulls_last("weeks_since_cohort"))
    )


def cohort_retention_literal(users: DataFrame, queries: DataFrame) -> DataFrame:
    """Retention with cohort size counted inside each (cohort, week) group.

    Every user is paired with each active week on or after the cohort week,
    or once with a NULL week. Non-NULL groups therefore show 100.00 and the
    NULL group 0.00; kept for continuity with reports built that way.
    """
    pairs = _pairings(users, queries)
    return (
        pairs.groupBy("cohort_week", "weeks_since_cohort")
        .agg(F.count_distinct("user_id").alias("cohort_size"),
             F.count_distinct(F.when(F.col("week").isNotNull(), F.col("user_id")))
             .alias("retained_users"))
        .withColumn("retention_rate_pct",
                    rounded_ratio(F.col("retained_users"), F.col("cohort_size"), 2, 100, 5))
        .orderBy("cohort_week", F.asc_nulls_last("weeks_since_cohort"))
    )
