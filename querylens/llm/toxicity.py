"""Toxicity scores by non-negative positive-unlabelled learning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from querylens.llm import textbytes
from querylens.llm.tables import fold, read_table, stored, with_defaults

BUCKETS = 1 << 20
# A piece of a word is its first 3 to 10 bytes, or all of it.
PREFIXES = range(3, 11)
FEATURES = 2_000
# Most documents of either kind that the classifier is fitted on.
SAMPLE = 12_000
THRESHOLD = 0.7

_LETTER = (np.arange(256) >= 0x80) | np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz'"))


def _pieces(texts: textbytes.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of every word piece, and each row's number of words. Words are runs of letters."""
    data = textbytes.LOWER[texts.data]
    words = textbytes.runs(texts, _LETTER[data])
    hashed, length = textbytes.SpanHasher(data), words.end - words.begin
    keys, rows = [hashed(words.begin, words.end) ^ np.uint64(1)], [words.row]
    for size in PREFIXES:
        has = length >= size
        keys.append(hashed(words.begin[has], words.begin[has] + size))
        rows.append(words.row[has])
    return ((np.concatenate(keys) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(rows),
            words.per_row(len(texts)))


def _values(texts: textbytes.Texts, index: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of the features that occur; ``index`` maps buckets to features or -1.

    The value is a rate, about one for a piece in every 50 words, so that a chance
    resemblance in a long text weighs little.
    """
    bucket, row, words = _pieces(texts)
    feature = index[bucket]
    known = feature >= 0
    cells, times = np.unique(row[known] * FEATURES + feature[known], return_counts=True)
    row = cells // FEATURES
    return row, cells % FEATURES, 50 * times / (words[row] + 20)


def fit_nnpu(row: np.ndarray, feature: np.ndarray, value: np.ndarray, positive: np.ndarray,
             unlabelled: np.ndarray, prior: float, steps: int = 300, rate: float = 0.05,
             shrink: float = 2e-4) -> np.ndarray:
    """Weights of a logistic classifier, the bias last, fitted without negative examples.

    The risk on negatives is that on unlabelled texts less the positives' share of it,
    ``prior`` times their own risk as negatives. Where a step makes this difference
    negative, the fit has begun to memorise, and the step goes back on it instead.
    """
    weights, mean, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    weights[-1] = np.log(prior / (1 - prior))
    share_p, share_u = positive / max(positive.sum(), 1), unlabelled / max(unlabelled.sum(), 1)
    for step in range(1, steps + 1):
        margin = np.bincount(row, weights[feature] * value, minlength=len(positive)) + weights[-1]
        score = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        as_negative = np.logaddexp(0, margin)
        slope = (share_u - prior * share_p) * score
        if ((share_u - prior * share_p) * as_negative).sum() >= 0:
            slope += prior * share_p * (score - 1)
        else:
            slope = -slope
        gradient = np.append(np.bincount(feature, slope[row] * value, minlength=FEATURES), slope.sum())
        gradient[:-1] += shrink * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def _sampled(rows: int, most: int) -> Column:
    """True for about ``most`` of ``rows`` rows, chosen by a hash of doc_id; for all if they are fewer."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int((1 << 40) * min(1.0, most / max(rows, 1)))


def _examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A stored sample of texts, each marked as a confirmed toxic one, an unlabelled one or both."""
    toxic = labels.where("toxic = 1").select("doc_id").distinct()
    toxic = toxic.where(_sampled(toxic.count(), SAMPLE)).withColumn("positive", F.lit(True))
    # At most about SAMPLE ids, so small enough to send to every executor.
    return stored(docs.join(F.broadcast(toxic), "doc_id", "left")
                  .select("text", F.coalesce("positive", F.lit(False)).alias("positive"),
                          _sampled(docs.count(), SAMPLE).alias("unlabelled"))
                  .where("positive OR unlabelled"), "toxicity-sample")


def _choose_features(examples: DataFrame) -> np.ndarray:
    """The FEATURES buckets that confirmed toxic texts contain most in excess of unlabelled ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch, texts in textbytes.steps(batches, "text"):
            bucket, row, _ = _pieces(texts)
            cells = np.unique(row * BUCKETS + bucket)
            row, bucket = cells // BUCKETS, cells % BUCKETS
            for total, kind in zip(totals, ("positive", "unlabelled")):
                total += np.bincount(bucket[batch.column(kind).to_numpy(zero_copy_only=False)[row]],
                                     minlength=BUCKETS)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in totals)],
                                         ["bucket", "positive", "unlabelled"])

    sizes = examples.agg(F.count_if("positive"), F.count_if("unlabelled")).first()
    share_p, share_u = F.col("positive") / max(sizes[0], 1), F.col("unlabelled") / max(sizes[1], 1)
    best = (examples.mapInArrow(count, "bucket long, positive long, unlabelled long")
            .groupBy("bucket").agg(F.sum("positive").alias("positive"), F.sum("unlabelled").alias("unlabelled"))
            .where((F.col("positive") >= 3) & (share_p > 1.5 * share_u))
            .orderBy(((share_p - share_u) / F.sqrt(share_u + 1e-3)).desc(), "bucket").limit(FEATURES))
    index = np.full(BUCKETS, -1, np.int64)
    chosen = best.toPandas()["bucket"].to_numpy(np.int64)
    index[chosen] = np.arange(len(chosen))
    return index


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Feature index and weights, from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Confirmed toxic texts are the positive examples; all documents, labelled or not,
    are the unlabelled ones. Labels of harmless texts serve only to estimate how common
    toxic texts are. Both samples hold about SAMPLE documents at most.
    """
    prior = labels.agg(F.avg("toxic")).first()[0]
    if not prior:
        return np.full(BUCKETS, -1, np.int64), np.append(np.zeros(FEATURES), -50.0)
    examples = _examples(docs, labels)
    index = _choose_features(examples)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in textbytes.steps(batches, "text"):
            row, feature, value = _values(texts, index)
            starts = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("positive"), batch.column("unlabelled"),
                 pa.ListArray.from_arrays(starts, pa.array(feature.astype(np.int32))),
                 pa.ListArray.from_arrays(starts, pa.array(value.astype(np.float32)))],
                ["positive", "unlabelled", "feature", "value"])

    found = examples.mapInArrow(
        extract, "positive boolean, unlabelled boolean, feature array<int>, value array<float>").toArrow()
    row = np.repeat(np.arange(len(found)), found["feature"].combine_chunks().value_lengths().to_numpy())
    flat = {c: found[c].combine_chunks().flatten().to_numpy() for c in ("feature", "value")}
    kinds = [found[c].to_numpy().astype(float) for c in ("positive", "unlabelled")]
    return index, fit_nnpu(row, flat["feature"], flat["value"], *kinds, prior=min(float(prior), 0.99))


def _broadcast_fit(docs: DataFrame, labels: DataFrame) -> Broadcast:
    labels = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    return docs.sparkSession.sparkContext.broadcast(fit(docs, labels))


def _chances(texts: textbytes.Texts, index: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The probability that each text is toxic."""
    row, feature, value = _values(texts, index)
    margin = np.bincount(row, weights[feature] * value, minlength=len(texts)) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The probability that each document is toxic: columns doc_id, score and predicted.

    ``labels`` has doc_id and toxic (0 or 1) for the documents to learn from. A null text
    counts as empty and scores as a text without any evidence. Without one toxic label,
    all scores are 0. ``predicted`` is 1 from a score of THRESHOLD on.
    """
    rows = with_defaults(docs, doc_id=id_column, text=text_column)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    model = _broadcast_fit(rows, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in textbytes.steps(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_chances(texts, *model.value))], ["doc_id", "score"])

    return (rows.mapInArrow(score, f"doc_id {id_type}, score double")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, each judged by its own text."""
    model = _broadcast_fit(with_defaults(docs, doc_id="doc_id", text="text"), labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in textbytes.steps(batches, "text"):
            yield batch.filter(pa.array(_chances(texts, *model.value) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def _held_out() -> Column:
    return F.coalesce(fold("doc_id", 3) == 1, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from the labels of two thirds of them."""
    labels = read_table(spark, root, "labels").where(~_held_out())
    return (score_toxicity(read_table(spark, root, "documents"), labels)
            .select("doc_id", _held_out().alias("held_out"), "score", "predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that are not predicted toxic."""
    return without_toxic(docs, read_table(spark, root, "labels").where(~_held_out()))
