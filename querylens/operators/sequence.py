"""Ordering rows within a key without sorting a whole key in one task.

A window ``partitionBy(key).orderBy(ts)`` puts every row of a key into one
task; one heavy user or session can hold a large share of the log. Here a
key's rows are split into time buckets (one hour by default). Each bucket
is ordered on its own, and a second, much smaller window over one summary
row per (key, bucket) carries counts and the previous row across bucket
borders. The result equals a single window over the key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querylens.functions.calendar import whole_periods

HOUR_MICROS = 3_600_000_000


def sequence_within(df: DataFrame, key: str, ts: str, tie: str,
                    starts: Callable[[Column, Column], Column] | None = None,
                    bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Add the row order within ``key`` by ``(ts, tie)``.

    Adds ``seq`` (1, 2, ...), ``prev_ts`` and ``prev_id`` (the previous row's
    ``ts`` and ``tie``, NULL for the first) and ``is_last``. With ``starts``,
    a predicate of ``(ts, prev_ts)`` that marks a row opening a new group
    (the first row always does), also adds ``group_seq``: the running number
    of groups opened so far, which identifies each row's group.
    """
    bucket = whole_periods(F.unix_micros(F.col(ts)), bucket_micros)
    rows = df.withColumn("_b", bucket)
    w_in = Window.partitionBy(key, "_b").orderBy(ts, tie)
    whole = w_in.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (rows.withColumn("_rn", F.row_number().over(w_in))
            .withColumn("_lag_ts", F.lag(ts).over(w_in))
            .withColumn("_lag_id", F.lag(tie).over(w_in))
            .withColumn("_end_ts", F.last(ts).over(whole))
            .withColumn("_end_id", F.last(tie).over(whole)))
    inner_start = F.lit(False)
    if starts is not None:
        inner_start = F.coalesce(F.col("_lag_ts").isNotNull() & starts(F.col(ts), F.col("_lag_ts")),
                                 F.lit(False))
    rows = rows.withColumn("_inner_start", inner_start)

    buckets = rows.groupBy(key, "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(ts).alias("_first_ts"),
        F.max("_end_ts").alias("_last_ts"), F.max("_end_id").alias("_last_id"),
        F.count_if("_inner_start").alias("_inner_starts"))
    w_b = Window.partitionBy(key).orderBy("_b")
    before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    buckets = (buckets
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .withColumn("_prev_last_ts", F.lag("_last_ts").over(w_b))
               .withColumn("_prev_last_id", F.lag("_last_id").over(w_b))
               .withColumn("_last_bucket", F.lead("_b").over(w_b).isNull()))
    if starts is not None:
        first_start = (F.col("_prev_last_ts").isNull()
                       | F.coalesce(starts(F.col("_first_ts"), F.col("_prev_last_ts")), F.lit(False)))
        buckets = (buckets.withColumn("_first_start", first_start)
                   .withColumn("_starts", F.col("_inner_starts") + F.col("_first_start").cast("long"))
                   .withColumn("_start_offset", F.coalesce(F.sum("_starts").over(before), F.lit(0))))
    keep = [key, "_b", "_n", "_offset", "_prev_last_ts", "_prev_last_id", "_last_bucket"]
    if starts is not None:
        keep += ["_first_start", "_start_offset"]
    joined = rows.join(buckets.select(*keep), [key, "_b"])
    first_in_bucket = F.col("_rn") == 1
    out = (joined
           .withColumn("seq", (F.col("_offset") + F.col("_rn")).cast("long"))
           .withColumn("prev_ts", F.when(first_in_bucket, F.col("_prev_last_ts"))
                       .otherwise(F.col("_lag_ts")))
           .withColumn("prev_id", F.when(first_in_bucket, F.col("_prev_last_id"))
                       .otherwise(F.col("_lag_id")))
           .withColumn("is_last", F.col("_last_bucket") & (F.col("_rn") == F.col("_n"))))
    if starts is not None:
        start = F.when(first_in_bucket, F.col("_first_start")).otherwise(F.col("_inner_start"))
        running = F.sum(start.cast("long")).over(
            w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn("group_seq", F.col("_start_offset") + running)
    return out.drop("_b", "_rn", "_lag_ts", "_lag_id", "_end_ts", "_end_id", "_inner_start", "_n",
                    "_offset", "_prev_last_ts", "_prev_last_id", "_last_bucket", "_first_start",
                    "_start_offset")
