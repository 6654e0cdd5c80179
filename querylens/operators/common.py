"""Building blocks shared by the operators: de-duplication, top-k, size checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_queries(queries: DataFrame, *cols: str) -> DataFrame:
    """One row per ``query_id`` with the given columns, hash-partitioned on ``query_id``.

    Apply filters before calling this so they reach the Parquet scan; repeated
    deliveries are exact copies, so filtering first changes nothing. Because
    copies are identical, ``distinct`` over the projection equals keeping one
    row per id, and it plans as a hash aggregate inside the id partitioning
    (``first()`` over strings would force a sort-based aggregate instead).
    """
    wanted = list(dict.fromkeys(["query_id", *cols]))
    return queries.select(*wanted).repartition("query_id").distinct()


def with_click_counts(q: DataFrame, per_query_clicks: DataFrame) -> DataFrame:
    """Left-join per-query click counts; unclicked queries get ``click_count`` 0."""
    return (
        q.join(per_query_clicks.select("query_id", "click_count"), "query_id", "left")
        .withColumn("click_count", F.coalesce(F.col("click_count"), F.lit(0)))
    )


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    position_col: str = "position", salt_buckets: int = 64,
                    salt_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, numbered from 1.

    Exact two-stage top-k: rows are first ranked within ``(group, salt)``
    sub-groups, where the salt hashes ``salt_col``, and only each sub-group's
    first ``k`` survive. Every row of a group's overall top k is in the top k
    of its sub-group, so the second stage over at most ``k · salt_buckets``
    rows per group gives the exact answer while no single task has to sort a
    whole large group.
    """
    salted = df
    if salt_buckets > 1 and salt_col is not None:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets)))
        w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
        salted = (salted.withColumn("_pre", F.row_number().over(w1))
                  .where(F.col("_pre") <= k).drop("_pre", "_salt"))
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return salted.withColumn(position_col, F.row_number().over(w2)).where(F.col(position_col) <= k)


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """True when ``df`` has at most ``bound`` rows; reads no more than ``bound + 1``."""
    return df.limit(bound + 1).count() <= bound


def materialize(df: DataFrame, purpose: str = "state") -> DataFrame:
    """Write ``df`` to a new Parquet folder under the checkpoint root and read it back.

    Used by iterative operators to cut lineage between rounds. Unlike
    ``checkpoint()``, the read-back plan carries the real file size as its
    statistics, so join size estimates do not compound from round to round.
    """
    from querylens.session import fresh_work_dir

    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_counted(df: DataFrame, flag: str, purpose: str = "state") -> tuple[DataFrame, int, int]:
    """:func:`materialize`, also returning the row count and the count of rows with ``flag`` true.

    The counts are gathered by an observation on the write itself, so they
    cost no extra pass over the data.
    """
    from pyspark.sql import Observation

    seen = Observation(f"{purpose}-counts")
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.col(flag)).alias("flagged"))
    stored = materialize(observed, purpose)
    counts = seen.get
    return stored, int(counts.get("rows", 0)), int(counts.get("flagged", 0))
