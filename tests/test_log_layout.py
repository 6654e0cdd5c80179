"""Files of the log by day: even sizes, also where one text makes up most of a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from querylens import schemas
from querylens.sources.ingest import read_partitioned_log, write_partitioned_log


def test_a_frequent_text_spans_adjacent_even_files(spark, scratch):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = spark.range(20_000).select(
        F.col("id").alias("query_id"), F.lit(1).alias("session_id"), F.lit(1).alias("user_id"), F.lit("q").alias("query_text"),
        F.when(F.col("id") % 10 < 7, "hot").otherwise(F.concat(F.lit("t"), F.col("id") % 97)).alias("query_text_normalized"),
        (F.lit(at) + F.make_dt_interval(F.when(F.col("id") < 2_000, 1).otherwise(0))).alias("submitted_at"))
    rows = rows.select(*(F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schemas.QUERIES.fields))
    write_partitioned_log(rows, f"{scratch}/log", rows_per_file=2_000)
    stored = read_partitioned_log(spark, f"{scratch}/log")
    assert stored.drop("query_date").exceptAll(rows).isEmpty() and stored.count() == 20_000

    files = (stored.where("query_date = '2024-01-01'").groupBy(F.col("_metadata.file_name").alias("file"))
             .agg(F.count("*").alias("n"), F.min("query_text_normalized").alias("first"), F.max("query_text_normalized").alias("last"))
             .orderBy("file").collect())
    assert len(files) >= 9 and max(f.n for f in files) < 3_500
    assert sum(f.first == "hot" for f in files) >= 5
    assert all(a.last <= b.first for a, b in zip(files, files[1:]))
