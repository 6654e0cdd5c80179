"""Loading the raw log: typed ingest, quarantine of invalid rows, day-partitioned layout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DateType, DecimalType, IntegerType, LongType,
                               ShortType, StructField, StructType, TimestampNTZType, TimestampType)

from querylens import schemas
from querylens.functions import utc_date
from querylens.sources.tables import distinct_rows, table_path

_INTEGRAL_WIDTH = {ByteType: 1, ShortType: 2, IntegerType: 4, LongType: 8}


class SchemaMismatch(Exception):
    """A raw table lacks a declared column or holds a type that cannot take the declared one."""


def _fits(found: DataType, declared: DataType) -> bool:
    if found == declared:
        return True
    if type(found) in _INTEGRAL_WIDTH and type(declared) in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[type(found)] <= _INTEGRAL_WIDTH[type(declared)]
    if isinstance(found, DecimalType) and isinstance(declared, DecimalType):
        return (found.scale <= declared.scale
                and found.precision - found.scale <= declared.precision - declared.scale)
    if type(found) in _INTEGRAL_WIDTH and isinstance(declared, DecimalType):
        return declared.precision - declared.scale >= 19
    return isinstance(found, (TimestampType, TimestampNTZType)) and isinstance(declared, TimestampType)


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column exists with a fitting type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"{name}.{field.name} is missing")
        elif not _fits(have[field.name], field.dataType):
            problems.append(f"{name}.{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def typed_rows(raw: DataFrame, declared: StructType) -> DataFrame:
    """``raw`` with its declared types, each exact row once.

    Rows are first distributed by their id, the first column, so that no task has to hold
    the distinct rows of a whole input file.
    """
    typed = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
    return distinct_rows(typed, declared.fieldNames()[0])


def ingest_raw_log(spark: SparkSession, source_root: str, target_root: str,
                   names: tuple[str, ...] = tuple(schemas.RAW_LOG)) -> DataFrame:
    """Load the raw log tables with their declared schemas and store each one.

    Every table's schema is checked before anything is written, so a
    missing or mistyped column fails the load with nothing new stored. Each
    table is then cast to its declared types, stored once per exact row
    (replacing any earlier load), and counted on the way in and out with
    observations instead of extra scans. Returns ``tbl, rows_read, rows_loaded``.
    """
    raw = {}
    for name in names:
        df = spark.read.parquet(table_path(source_root, name))
        check_schema(name, df.schema, schemas.RAW_LOG[name])
        raw[name] = df
    counts = []
    for name in names:
        declared = schemas.RAW_LOG[name]
        read_obs, load_obs = Observation(f"{name}_read"), Observation(f"{name}_loaded")
        read = raw[name].observe(read_obs, F.count(F.lit(1)).alias("n"))
        loaded = typed_rows(read, declared).observe(load_obs, F.count(F.lit(1)).alias("n"))
        loaded.write.mode("overwrite").parquet(f"{target_root}/{name}")
        counts.append((name, int(read_obs.get["n"]), int(load_obs.get["n"])))
    return spark.createDataFrame(counts, "tbl string, rows_read bigint, rows_loaded bigint")


@dataclass(frozen=True)
class QuarantineResult:
    clean_queries: str
    clean_clicks: str
    quarantine: str


def quarantine_reasons(queries: DataFrame, clicks: DataFrame, sessions: DataFrame,
                       results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Queries and clicks, one row per id, each with its first failed rule or NULL.

    Reference checks are left joins against the distinct ids of the target
    table, so every id keeps exactly one row.
    """
    q = queries.repartition("query_id").distinct()
    session_ids = sessions.select("session_id").distinct().withColumn("_has_session", F.lit(True))
    q = q.join(session_ids, "session_id", "left")
    q_reason = (F.when(F.col("query_text").isNull(), "missing_text")
                .when(F.col("result_count").isNull() | (F.col("result_count") < 0), "bad_result_count")
                .when(F.col("query_position") < 1, "bad_position")
                .when(F.col("_has_session").isNull(), "orphan_session"))
    q = q.withColumn("reason", q_reason).drop("_has_session")

    c = clicks.repartition("click_id").distinct()
    result_ids = results.select("result_id").distinct().withColumn("_has_result", F.lit(True))
    query_ids = queries.select("query_id").distinct().withColumn("_has_query", F.lit(True))
    c = c.join(result_ids, "result_id", "left").join(query_ids, "query_id", "left")
    c_reason = (F.when(F.col("dwell_time_ms") < 0, "negative_dwell")
                .when(F.col("_has_result").isNull(), "orphan_result")
                .when(F.col("_has_query").isNull(), "orphan_query"))
    c = c.withColumn("reason", c_reason).drop("_has_result", "_has_query")
    return q, c


def clean_and_quarantine(spark: SparkSession, queries: DataFrame, clicks: DataFrame,
                         sessions: DataFrame, results: DataFrame,
                         target_root: str) -> QuarantineResult:
    """Store valid queries and clicks (one row per id) and a quarantine with one reason each.

    The flagged tables are checkpointed once, then split three ways, so the
    joins run a single time and every id lands in exactly one place.
    """
    q, c = quarantine_reasons(queries, clicks, sessions, results)
    q = q.checkpoint()
    c = c.checkpoint()
    out = QuarantineResult(f"{target_root}/queries_clean", f"{target_root}/click_events_clean",
                           f"{target_root}/quarantine")
    q.where(F.col("reason").isNull()).select(*schemas.QUERIES.fieldNames()) \
        .write.mode("overwrite").parquet(out.clean_queries)
    c.where(F.col("reason").isNull()).select(*schemas.CLICK_EVENTS.fieldNames()) \
        .write.mode("overwrite").parquet(out.clean_clicks)
    bad = (q.where(F.col("reason").isNotNull())
           .select(F.lit("queries").alias("tbl"), F.col("query_id").alias("id"), "reason")
           .unionByName(c.where(F.col("reason").isNotNull())
                        .select(F.lit("click_events").alias("tbl"), F.col("click_id").alias("id"),
                                "reason")))
    bad.write.mode("overwrite").parquet(out.quarantine)
    return out


def write_partitioned_log(queries: DataFrame, target: str, rows_per_file: int = 2_000_000,
                          grain: str = "day") -> None:
    """Store the queries log by UTC day (or month), with equal texts adjacent inside each.

    Range partitioning on (period, text, id) gives each task a contiguous slice of about
    ``rows_per_file`` rows at most, with borders drawn by how many rows each period and text
    has. So a period is written as a few even files sorted by text, a text with more rows than
    a file takes spans adjacent ones, and a filter on the partition column
    reads only its folders. Rewriting a period replaces only that period.
    The partition column is ``query_date`` for days and ``query_month`` for
    months.
    """
    day = utc_date(F.col("submitted_at"))
    if grain == "day":
        column, value = "query_date", day
    elif grain == "month":
        column, value = "query_month", F.trunc(day, "month")
    else:
        raise ValueError("grain must be 'day' or 'month'")
    with_period = queries.withColumn(column, value)
    files = max(-(-queries.count() // rows_per_file), queries.sparkSession.sparkContext.defaultParallelism)
    laid_out = (with_period.repartitionByRange(files, column, "query_text_normalized", F.xxhash64("query_id"))
                .sortWithinPartitions(column, "query_text_normalized"))
    (laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(target))


def read_partitioned_log(spark: SparkSession, target: str) -> DataFrame:
    schema = StructType(schemas.QUERIES.fields + [StructField("query_date", DateType(), True)])
    return spark.read.schema(schema).parquet(target)

