"""Exact de-duplication by content hash, with the bytes compared."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from querylens.llm import textbytes
from querylens.llm.tables import HashFilter, kept_rows, read_table, stored, with_defaults


def content_hash(text: bytes) -> bytes:
    """128 bits of a text's content."""
    return hashlib.blake2b(text, digest_size=16).digest()


def _short(prints: list[bytes]) -> np.ndarray:
    """The first 64 bits of every content hash."""
    return np.frombuffer(b"".join(p[:8].ljust(8, b"\0") for p in prints), np.int64)


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 keep: str = "largest", hashed: Callable[[bytes], bytes] = content_hash) -> DataFrame:
    """For every document, which one of its exact copies stays.

    Texts are equal when they are identical after A-Z are lower-cased; a null is an
    empty text. Documents are grouped by a 128-bit hash. Only texts whose hash
    repeats are shuffled, to be compared byte by byte, so that a collision never
    joins two texts. ``keep`` names the id that stays, 'largest' or 'smallest'. Rows
    that repeat an id share its outcome.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the lower-cased text).
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    rows = with_defaults(docs, doc_id=id_column, text=text_column)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    spark = docs.sparkSession

    def lowered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
        for batch, texts in textbytes.steps(batches, "text"):
            joined = textbytes.LOWER[texts.data].tobytes()
            ends = texts.starts.tolist()
            yield batch, [joined[a:b] for a, b in zip(ends, ends[1:])]

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in lowered(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(marks := [hashed(t) for t in texts], pa.binary()),
                 pa.array(_short(marks)), pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
                ["doc_id", "print", "hash", "text_sha256"])

    prints = stored(rows.mapInArrow(
        fingerprints, f"doc_id {id_type}, print binary, hash long, text_sha256 string"), "content-hashes")
    repeats = spark.sparkContext.broadcast(
        HashFilter.of(prints.groupBy("hash").count().where("count > 1")))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in lowered(batches):
            marks = [hashed(t) for t in texts]
            hit = np.flatnonzero(repeats.value.holds(_short(marks)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(hit)), pa.array([marks[i] for i in hit], pa.binary()),
                 pa.array([texts[i] for i in hit], pa.binary())], ["doc_id", "print", "text"])

    stays = F.max("doc_id") if keep == "largest" else F.min("doc_id")
    groups = (rows.mapInArrow(candidates, f"doc_id {id_type}, print binary, text binary")
              .groupBy("print", "text").agg(F.count("*").alias("group_size"), stays.alias("keep_id"))
              .where("group_size > 1")
              .select("print", F.sha2("text", 256).alias("text_sha256"), "group_size", "keep_id"))
    return (prints.join(groups, ["print", "text_sha256"], "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
                    "text_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies in ``documents``: of equal texts, the largest doc_id stays."""
    return exact_copies(read_table(spark, root, "documents"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that stay when of every group of equal texts one is kept."""
    return kept_rows(docs, exact_copies)
