"""Small helpers that the corpus jobs share: reading, storing and splitting tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from querylens.session import fresh_work_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    It cuts the lineage, and a lost executor loses no part of it.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, purpose: str, key: str) -> DataFrame:
    """Like :func:`stored`, with the rows of a ``key`` kept together.

    Grouping by that key or joining on it then shuffles nothing of this table. The table
    name is needed only to read it back; Spark's catalog does not keep it.
    """
    spark = df.sparkSession
    name = f"{purpose}_{uuid.uuid4().hex}".replace("-", "_")
    (df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
     .option("path", fresh_work_dir(spark, purpose)).format("parquet").saveAsTable(name))
    kept = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return kept


def fold(id_column: str, folds: int) -> Column:
    """A stable fold number of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def with_defaults(docs: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns, under plain names, so that further columns of any name do no harm."""
    return docs.select(*(F.col(f"`{source}`").alias(name) for name, source in columns.items()))


def _with_keys(docs: DataFrame) -> DataFrame:
    """Every row as the struct doc, beside a key that stays the same however often it is read.

    Rows of a plain table of files are told apart by their place in them. Others are stored,
    with a number each.
    """
    if docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation":
        place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
        return docs.select(place.alias("key"), F.struct("*").alias("doc"))
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("doc")), "rows")


def kept_rows(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, each judged for itself.

    ``judge`` gets the columns doc_id and text and returns doc_id and kept. There, doc_id
    is the row's own key: its id and then its place. So keys are in the order of the ids,
    and rows that share an id or have none are told apart.
    """
    rows = _with_keys(docs)
    verdicts = judge(rows.select(F.struct("doc.doc_id", "key").alias("doc_id"), F.col("doc.text").alias("text")))
    # Stored, so that Spark knows how few they are and sends them to the texts where it can.
    rejected = stored(verdicts.where("NOT kept").select("doc_id.key"), "rejected")
    return rows.join(rejected, "key", "left_anti").select("doc.*")


class HashFilter:
    """A Bloom filter of 64-bit hashes that is at most 16 MB large, to send to every executor.

    It keeps rows that a join would drop anyway from being shuffled. Past some 50 million
    hashes it lets more and more rows through, which costs time but changes no result.
    """

    BITS = 1 << 27

    def __init__(self, words: np.ndarray, bits: np.ndarray):
        self._table = np.zeros(self.BITS // 32, np.uint32)
        self._table[words] = bits

    @classmethod
    def of(cls, hashes: DataFrame) -> HashFilter:
        """The filter of the column 'hash' of ``hashes``, filled by Spark and collected as one bit map."""
        at = F.explode(F.array(*(F.shiftrightunsigned("hash", shift).bitwiseAND(cls.BITS - 1) for shift in (0, 27))))
        found = (hashes.select(at.alias("at")).groupBy(F.shiftright("at", 5).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, int(at & 31))")).alias("bits")).toPandas())
        return cls(found["word"].to_numpy(np.int64), found["bits"].to_numpy(np.int64))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be in the filter; always true for those that are."""
        hashes = hashes.astype(np.int64).view(np.uint64)
        found = np.ones(len(hashes), bool)
        for shift in (0, 27):
            at = (hashes >> np.uint64(shift)) & np.uint64(self.BITS - 1)
            found &= (self._table[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32)) & 1 == 1
        return found
