"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from querylens.llm import textbytes
from querylens.llm.tables import fold, read_table, with_defaults

BUCKETS = 1 << 16
SIZES = (1, 2, 3, 4)
UNDETERMINED = "und"


def _grams(texts: textbytes.Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every n-gram size, the bucket of each n-gram and the row it is in.

    A-Z count as a-z. N-grams are runs of whole characters that do not cross rows.
    """
    data = textbytes.LOWER[texts.data]
    begin = np.flatnonzero((data & 0xC0) != 0x80)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(np.searchsorted(begin, texts.starts)))
    begin = np.append(begin, len(data))
    hashed = textbytes.SpanHasher(data)
    for size in SIZES:
        if len(row) < size:
            return
        keys = hashed(begin[:-size], begin[size:])
        within = row[:len(row) - size + 1] == row[size - 1:]
        yield ((keys ^ np.uint64(size)) % np.uint64(BUCKETS)).astype(np.int32)[within], row[:len(within)][within]


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each bucket of n-grams occurs in each language: columns lang, bucket, n.

    ``docs`` has lang and text. A task keeps one row of counts per language it meets.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch, texts in textbytes.steps(batches, "text"):
            langs = batch.column("lang").dictionary_encode()
            names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)
            for bucket, row in _grams(texts):
                cells = np.bincount(codes[row] * np.int64(BUCKETS) + bucket, minlength=len(names) * BUCKETS)
                for name, counts in zip(names, cells.reshape(len(names), BUCKETS)):
                    totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(counts[used])],
                ["lang", "bucket", "n"])

    return (docs.mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def fit(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` and their log-probability matrix, one row per bucket.

    The matrix has BUCKETS entries per language, however many documents there are.
    """
    counts = count_grams(docs).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.5)
    table[counts["bucket"], np.searchsorted(names, counts["lang"].to_numpy(str)) if names else []] += counts["n"]
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def identify(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id",
             text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The most likely language of every document.

    The model learns from the rows of ``labelled`` that name a language. Every language
    is taken as equally likely beforehand. A text without letters, or null, is 'und'
    with score 0, and so is every text when there is nothing to learn from.

    Returns doc_id, lang_pred and score: the posterior of the language, its evidence
    averaged over the text's characters so that long texts do not all score 1.
    """
    names, table = fit(with_defaults(labelled, text=text_column, lang=lang_column).where("lang IS NOT NULL"))
    model = docs.sparkSession.sparkContext.broadcast(table)
    rows = with_defaults(docs, doc_id=id_column, text=text_column)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in textbytes.steps(batches, "text"):
            total = np.zeros((len(texts), len(names)))
            grams = np.zeros(len(texts))
            for bucket, row in _grams(texts):
                grams += np.bincount(row, minlength=len(texts))
                for k in range(len(names)):
                    total[:, k] += np.bincount(row, model.value[:, k][bucket], minlength=len(texts))
            known = batch.column("letters").to_numpy(zero_copy_only=False) & (len(names) > 0)
            best = total.argmax(axis=1) if names else np.zeros(len(texts), int)
            mean = total / np.maximum(grams, 1)[:, None] * np.minimum(grams, 40)[:, None]
            share = 1 / np.exp(mean - mean.max(axis=1, keepdims=True)).sum(axis=1) if names else 0 * grams
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([names[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, share, 0.0))], ["doc_id", "lang_pred", "score"])

    return (rows.withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
            .mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all ``documents``, learnt from three of four documents that name theirs."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return (identify(docs, docs.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
