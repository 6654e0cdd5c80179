"""Two-phase partition writes and keyed upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from querylens.sources import store

SCHEMA = StructType([StructField("day", DateType()), StructField("k", StringType()),
                     StructField("v", LongType()), StructField("w", LongType())])
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _table(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path)
                  .select("day", "k", "v", "w").collect())


def test_upsert_updates_inserts_and_keeps(spark, scratch):
    path = f"{scratch}/t"
    prior = spark.createDataFrame([(D1, "a", 1, 10), (D1, "b", 2, 20), (D2, "a", 3, 30), (D3, None, 4, 40)], SCHEMA)
    store.replace_partitions(spark, path, prior, ["day"], SCHEMA)
    updates = spark.createDataFrame([(D1, "a", 100, None), (D1, "c", 5, 50), (D3, None, 7, 70)], SCHEMA)
    store.upsert(spark, path, updates, ["day", "k"], ["day"], SCHEMA, keep_on_match=["w"])
    want = sorted([(D1, "a", 100, 10), (D1, "b", 2, 20), (D1, "c", 5, 50), (D2, "a", 3, 30), (D3, None, 7, 40)])
    assert _table(spark, path) == want
    store.upsert(spark, path, updates, ["day", "k"], ["day"], SCHEMA, keep_on_match=["w"])
    assert _table(spark, path) == want


def test_update_to_null_sticks(spark, scratch):
    path = f"{scratch}/t"
    store.replace_partitions(spark, path, spark.createDataFrame([(D1, "a", 1, 10)], SCHEMA), ["day"], SCHEMA)
    store.upsert(spark, path, spark.createDataFrame([(D1, "a", None, None)], SCHEMA), ["day", "k"], ["day"], SCHEMA)
    assert _table(spark, path) == [(D1, "a", None, None)]


def test_staged_write_is_committed_by_the_next_writer(spark, scratch):
    path = f"{scratch}/t"
    store.replace_partitions(spark, path, spark.createDataFrame([(D1, "a", 1, 1), (D2, "b", 2, 2)], SCHEMA),
                             ["day"], SCHEMA)
    store.upsert(spark, path, spark.createDataFrame([(D1, "a", 9, 9)], SCHEMA), ["day", "k"], ["day"], SCHEMA,
                 commit=False)
    assert _table(spark, path) == [(D1, "a", 1, 1), (D2, "b", 2, 2)]
    assert store.recover(spark, path, SCHEMA)
    assert _table(spark, path) == [(D1, "a", 9, 9), (D2, "b", 2, 2)]
    assert store.recover(spark, path, SCHEMA) == []


def test_rows_of_a_null_partition_survive(spark, scratch):
    path = f"{scratch}/t"
    store.replace_partitions(spark, path, spark.createDataFrame([(None, "a", 1, 1), (D1, "b", 2, 2)], SCHEMA), ["day"], SCHEMA)
    updates = spark.createDataFrame([(None, "c", 3, 3), (D2, "d", 4, 4)], SCHEMA)
    store.upsert(spark, path, updates, ["day", "k"], ["day"], SCHEMA)
    got = {tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).select("day", "k", "v", "w").collect()}
    assert got == {(None, "a", 1, 1), (None, "c", 3, 3), (D1, "b", 2, 2), (D2, "d", 4, 4)}
