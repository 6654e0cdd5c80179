"""Stored Parquet tables: partition replacement and keyed upserts that survive a stop.

Plain Parquet has no transactions, and overwriting a path that is being
read destroys it. Every write here therefore goes in two phases:

1. *prepare*: the complete new content of the affected partitions is
   written to a hidden staging folder inside the table (``_staging/<run>``),
   and a marker ``_pending/<run>`` records it;
2. *commit*: the staged content replaces exactly those partitions through
   dynamic partition overwrite, and a marker ``_applied/<run>`` is written.

A run that stops before its commit finishes leaves a pending marker
without an applied one. The next write to the table first commits that
staged content again (the staged content is complete, so committing it
twice is harmless), then proceeds. Readers ignore the ``_``-prefixed
folders. Staging folders are removed by the run that made them once its
commit is recorded; a stopped run's folder is left for an operator.

This assumes one writer per table at a time, like the nightly job.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return fs.exists(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    p, fs = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def has_rows_or_pending(spark: SparkSession, table: str) -> bool:
    """Whether a write to the partitioned ``table`` has been committed or will be by :func:`recover`.

    A write that was stopped while it was staged leaves the table's folder, but neither.
    """
    return (any(not name.startswith(("_", ".")) for name in list_names(spark, table))
            or bool(list_names(spark, f"{table}/_pending")))


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing is stored there yet."""
    if not exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None


def _marker(spark: SparkSession, path: str, stage: str, partition_by: Sequence[str]) -> None:
    """Write a one-line JSON marker file (a plain file write, no Spark job)."""
    body = json.dumps({"stage": stage, "partition_by": ",".join(partition_by),
                       "written_at": dt.datetime.now(dt.timezone.utc).isoformat()})
    p, fs = _path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(body.encode("utf-8")))
    finally:
        out.close()


def _read_marker(spark: SparkSession, path: str) -> dict | None:
    p, fs = _path(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return None
    stream = fs.open(p)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def _write_partitions(rows: DataFrame, table: str, partition_by: Sequence[str], gather: bool) -> None:
    """Overwrite the partitions present in ``rows``; with ``gather``, few tasks write each of them."""
    rows = rows.hint("rebalance", *partition_by) if gather else rows
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(table))


def _commit(spark: SparkSession, table: str, stage: str, partition_by: Sequence[str],
            schema: StructType | None, gather: bool = True) -> None:
    staged = read_stored(spark, stage, schema)
    if staged is None:
        return
    _write_partitions(staged, table, partition_by, gather)


def recover(spark: SparkSession, table: str, schema: StructType | None = None) -> list[str]:
    """Commit again any staged write that a stopped run left without its commit marker."""
    pending = [n for n in list_names(spark, f"{table}/_pending") if not n.startswith(".")]
    applied = set(list_names(spark, f"{table}/_applied"))
    redone = []
    for run in pending:
        if run in applied:
            continue
        marker = _read_marker(spark, f"{table}/_pending/{run}")
        if marker is not None and exists(spark, f"{marker['stage']}/_SUCCESS"):
            _commit(spark, table, marker["stage"], marker["partition_by"].split(","), schema)
        _marker(spark, f"{table}/_applied/{run}", marker["stage"] if marker else "",
                marker["partition_by"].split(",") if marker else [])
        redone.append(run)
    return redone


def replace_partitions(spark: SparkSession, table: str, content: DataFrame,
                       partition_by: Sequence[str], schema: StructType | None = None,
                       commit: bool = True, direct_if_new: bool = True, gather: bool = True) -> str:
    """Replace the partitions present in ``content`` with it; others stay.

    Returns the run id. With ``commit=False`` the content is only staged
    (the first phase), as a stop between the phases would leave it. A table
    that does not exist yet is written in place unless ``direct_if_new`` is
    off; callers that check for the table's existence to decide whether to
    write it at all (such as seeding) turn it off. ``gather`` shuffles all rows
    to keep files few; without it every task writes a file into each partition
    it has rows of, which suits large content in few partitions.
    """
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    if commit and direct_if_new and not exists(spark, table):
        # A new table has no rows to protect: write it in place. A stop part-way
        # leaves the folder, so the next write takes the two-phase path.
        _write_partitions(content, table, partition_by, gather)
        return run
    recover(spark, table, schema)
    stage = f"{table}/_staging/{run}"
    content.write.mode("error").parquet(stage)
    _marker(spark, f"{table}/_pending/{run}", stage, partition_by)
    if not commit:
        return run
    _commit(spark, table, stage, partition_by, schema, gather)
    _marker(spark, f"{table}/_applied/{run}", stage, partition_by)
    remove_own(spark, stage)
    return run


def merge_rows(existing: DataFrame, updates: DataFrame, keys: Sequence[str],
               keep_on_match: Sequence[str] = ()) -> DataFrame:
    """Full outer merge by ``keys`` (NULL-safe): updates win, other rows stay.

    Columns in ``keep_on_match`` keep their existing value when a key is
    matched and take the update's value for a new key. The choice is made by
    presence flags, so an update that sets a column to NULL sticks.
    """
    old = existing.withColumn("_old", F.lit(True))
    new = updates.withColumn("_new", F.lit(True))
    cond = reduce(lambda a, b: a & b, [old[k].eqNullSafe(new[k]) for k in keys])
    joined = old.join(new, cond, "full_outer")
    is_new = F.coalesce(new["_new"], F.lit(False))
    is_old = F.coalesce(old["_old"], F.lit(False))

    def pick(c: str) -> Column:
        if c in keep_on_match:
            return F.when(is_old, old[c]).otherwise(new[c]).alias(c)
        return F.when(is_new, new[c]).otherwise(old[c]).alias(c)

    return joined.select(*[pick(c) for c in existing.columns])


def upsert(spark: SparkSession, table: str, updates: DataFrame, keys: Sequence[str],
           partition_by: Sequence[str], schema: StructType, keep_on_match: Sequence[str] = (),
           commit: bool = True) -> str:
    """Merge ``updates`` into the partitioned table at ``table`` by ``keys``.

    The updates are computed once and staged; only partitions that receive
    an update are then read, merged and rewritten, and every other partition
    stays untouched on storage. ``updates`` must hold each key once. The list
    of touched partition values comes back to the driver; it is as long as
    the number of partitions written, not the number of rows.
    """
    recover(spark, table, schema)
    existing = read_stored(spark, table, schema)
    if existing is None:
        return replace_partitions(spark, table, updates.select(*schema.fieldNames()),
                                  partition_by, schema, commit)
    held = f"{table}/_staging/updates-{uuid.uuid4().hex[:12]}"
    updates.select(*schema.fieldNames()).write.mode("error").parquet(held)
    staged = spark.read.schema(schema).parquet(held)
    touched = [tuple(r) for r in staged.select(*partition_by).distinct().collect()]
    if not touched:
        remove_own(spark, held)
        return ""
    # IN and = never match NULL, which is a partition value like any other.
    values = [t[0] for t in touched if t[0] is not None]
    if len(partition_by) == 1:
        in_touched = F.col(partition_by[0]).isin(values) if values else F.lit(False)
        if len(values) < len(touched):
            in_touched = in_touched | F.col(partition_by[0]).isNull()
    else:
        in_touched = reduce(lambda a, b: a | b, [
            reduce(lambda x, y: x & y, [F.col(p).eqNullSafe(F.lit(v)) for p, v in zip(partition_by, t)])
            for t in touched])
    merged = merge_rows(existing.where(in_touched), staged, keys, keep_on_match)
    run = replace_partitions(spark, table, merged, partition_by, schema, commit)
    remove_own(spark, held)
    return run


def materialize_table(spark: SparkSession, content: DataFrame, table: str,
                      if_exists: str = "ignore") -> DataFrame:
    """Store a query result at ``table``; keep (``"ignore"``) or refresh (``"overwrite"``) one there.

    Returns the stored table read back, so later steps read the stored
    snapshot rather than recomputing it.
    """
    if if_exists not in ("ignore", "overwrite"):
        raise ValueError("if_exists must be 'ignore' or 'overwrite'")
    if if_exists == "overwrite" or not exists(spark, table):
        content.write.mode("overwrite").parquet(table)
    return spark.read.schema(content.schema).parquet(table)


def overwrite_table(spark: SparkSession, table: str, content: DataFrame) -> None:
    """Replace a whole unpartitioned table with ``content`` (computed from other tables)."""
    content.write.mode("overwrite").parquet(table)


def append_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    rows.coalesce(1).write.mode("append").parquet(table)
