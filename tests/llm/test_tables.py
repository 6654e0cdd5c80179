"""Filtering rows by verdicts on each of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from querylens.llm.exact_copies import exact_copies
from querylens.llm.tables import kept_rows
from tests.llm.corpus import table


def test_rows_that_share_an_id_or_have_none_are_told_apart(spark, scratch):
    docs = (table(spark, ["a", "a", "b", None, "", "b"]).withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id") % 2))
            .withColumn("key", F.lit("x")).withColumn("row", F.lit(1)))
    docs.repartition(3).write.parquet(f"{scratch}/docs")
    # A plain table of files, and rows that were computed from it.
    for rows in (spark.read.parquet(f"{scratch}/docs"), spark.read.parquet(f"{scratch}/docs").unionByName(docs.limit(0))):
        kept = kept_rows(rows, exact_copies)
        assert kept.columns == docs.columns
        assert sorted(r.text or "" for r in kept.collect()) == ["", "a", "b"]
    doubled = spark.read.parquet(f"{scratch}/docs").withColumn("n_chars", F.explode(F.array(F.lit(1), F.lit(2))))
    assert kept_rows(doubled, exact_copies).count() == 3
