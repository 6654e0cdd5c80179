"""How five document filters overlap, whatever the order in which they are applied.

Documents arrive as a stream of files. Four filters look at the text alone; the fifth drops
copies, and which copy is the first can change with every file. So state per text keeps the
smallest id so far, and when a smaller one arrives, the document that held the place is
taken back from the counts of its class and counted as a copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from querylens.llm import textbytes
from querylens.llm.exact_copies import content_hash
from querylens.llm.tables import read_table
from querylens.session import fresh_work_dir
from querylens.sources.store import exists
from querylens.streaming.sources import run_to_end, stream_files

# A: too few words. B: few distinct words. C: many capitals. D: holds a symbol. E: copy of a smaller id's text.
FILTERS = "ABCDE"
MIN_WORDS = 200
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
_CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
# Texts whose state is kept together. Python is called once for such a group and micro-batch.
TEXTS_PER_GROUP = 1000

_CLASS = ["part", "failed", "good", "toxic"]
_CLASS_TYPES = "part string, failed string, good boolean, toxic boolean"
_STATE = ["text_key", "doc_id", *_CLASS]


def failed_by_text(texts: textbytes.Texts) -> np.ndarray:
    """The letters of the filters A to D that each text fails."""
    data, rows = texts.data, len(texts)

    def count(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marks)))[texts.starts])

    words = textbytes.words(texts)
    keyed = textbytes.SpanHasher(data)(words.begin, words.end) ^ textbytes.scramble(words.row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keyed)
    new = np.diff(keyed[order], prepend=~keyed[order[:1]]) != 0
    n_words, distinct = words.per_row(rows), np.bincount(words.row[order[new]], minlength=rows)
    tests = [n_words < MIN_WORDS, 100 * distinct < 50 * n_words,
             100 * count(_CAPITALS[data]) > 3 * count((data & 0xC0) != 0x80), count(SYMBOLS[data]) > 0]
    letters = np.full(rows, "", dtype=object)
    for letter, fails in zip(FILTERS, tests):
        letters[fails] += letter
    return letters


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in textbytes.steps(batches, "text"):
        whole, ends = texts.data.tobytes(), texts.starts.tolist()
        keys = pa.array([content_hash(whole[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([keys, batch.column("doc_id"), batch.column("part"), pa.array(failed_by_text(texts), pa.string())],
                                         ["text_key", "doc_id", "part", "failed"])


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies of one class within a batch as one row, so that a text with countless copies sends few rows."""
    for batch in batches:
        keys = ["text_key", *_CLASS]
        rows = pa.Table.from_batches([batch]).group_by(keys, use_threads=False).aggregate([("doc_id", "min"), ([], "count_all")])
        yield from rows.select([*keys, "doc_id_min", "count_all"]).rename_columns([*keys, "doc_id", "copies"]).to_batches()


def count_changes(key: tuple, arrived: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold new documents into the first documents of some texts; yields what changes in the counts per class."""
    held = pd.DataFrame(dict(zip(_STATE, state.get)) if state.exists else {c: [] for c in _STATE}).assign(copies=0)
    rows = pd.concat([held, *arrived] if len(held) else list(arrived), ignore_index=True)
    rows = rows.sort_values(["doc_id", "part", "good", "toxic"], kind="stable")
    first, old = ~rows["text_key"].duplicated(), rows["copies"] == 0
    state.update(tuple(rows.loc[first, c].tolist() for c in _STATE))
    # A document that stays first changes nothing; one that no longer is becomes a copy.
    as_first = rows.assign(documents=first.astype(int) - old)
    as_copy = rows.assign(documents=rows["copies"] - first + old, failed=rows["failed"] + "E")
    changes = pd.concat([as_first, as_copy]).groupby(_CLASS, as_index=False)["documents"].sum()
    yield changes[changes["documents"] != 0]


def class_counts(spark: SparkSession, path: str, labels: DataFrame, folder: str, groups: int,
                 files_per_batch: int | None = None) -> DataFrame:
    """Documents per class: part, the filters they fail, and whether labelled good or toxic.

    Streams the table at ``path`` (doc_id, text, lang) in micro-batches of ``files_per_batch``
    files. ``folder`` keeps progress and counts: called again with the same folder and number
    of ``groups``, the job goes on where it stopped and reads only files that are new. A null
    text counts as empty and a null language as ''. A row without an id comes after all others,
    and a repeated row is a copy. ``labels`` has doc_id, quality and toxic.
    """
    schema = spark.read.parquet(path).select("doc_id", "text", "lang").schema
    labelled = labels.groupBy("doc_id").agg(
        *(F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    rows = stream_files(spark, path, schema, files_per_batch).select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), "text",
        F.coalesce("lang", F.lit("")).alias("part"))
    classed = (rows.mapInArrow(_features, "text_key binary, doc_id long, part string, failed string")
               .join(labelled, "doc_id", "left")
               .select("text_key", "doc_id", "part", "failed", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
               .mapInArrow(_combined, f"text_key binary, {_CLASS_TYPES}, doc_id long, copies long")
               .withColumn("texts", F.pmod(F.xxhash64("text_key"), F.lit(groups))))
    changes = (classed.groupBy("texts")
               .applyInPandasWithState(
                   count_changes, f"{_CLASS_TYPES}, documents long",
                   "text_key array<binary>, doc_id array<long>, part array<string>, failed array<string>, "
                   "good array<boolean>, toxic array<boolean>", "append", GroupStateTimeout.NoTimeout))

    def store(batch: DataFrame, number: int) -> None:
        # A batch that is run again after a stop replaces its own counts.
        (batch.groupBy(_CLASS).agg(F.sum("documents").alias("documents"))
         .write.mode("overwrite").parquet(f"{folder}/counts/batch={number}"))

    run_to_end(changes.writeStream.foreachBatch(store).outputMode("append")
               .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start())
    if not exists(spark, f"{folder}/counts"):
        return spark.createDataFrame([], f"{_CLASS_TYPES}, documents long")
    return (spark.read.schema(f"{_CLASS_TYPES}, documents long").parquet(f"{folder}/counts")
            .groupBy(_CLASS).agg(F.sum("documents").alias("documents")))


def interactions(counts: DataFrame) -> DataFrame:
    """What every filter removes at every place of every order, from the counts per class.

    One row per part, filter_order and step (its filter is that letter of the order): kept
    after the step, removed by it, redundant (fail this filter, removed earlier), unique_fails
    (fail no other filter), good_lost and toxic_lost (removed here), and shapley, what the
    filter removes in all 120 orders together.
    """
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = (counts.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("before", F.expr("left(filter_order, step - 1)"))
             .withColumn("fails", F.expr("instr(failed, filter) > 0"))
             .withColumn("gone", F.expr("translate(before, failed, '') != before")))
    removed = "fails AND NOT gone"
    sums = {"kept": "NOT fails AND NOT gone", "removed": removed, "redundant": "fails AND gone",
            "unique_fails": "failed = filter", "good_lost": f"{removed} AND good", "toxic_lost": f"{removed} AND toxic"}
    return (steps.groupBy("part", "filter_order", "step", "filter")
            .agg(*(F.expr(f"sum(if({test}, documents, 0L))").alias(name) for name, test in sums.items()))
            .withColumn("shapley", F.expr("sum(removed) OVER (PARTITION BY part, filter)")).drop("filter"))


def document_filters(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """The filters' interactions on all ``documents``, whose files arrive in about ``batches`` micro-batches."""
    path = f"{root.rstrip('/')}/documents.parquet"
    docs = spark.read.parquet(path)
    counts = class_counts(spark, path, read_table(spark, root, "labels"), fresh_work_dir(spark, "filter-audit"),
                          groups=docs.count() // TEXTS_PER_GROUP + 1,
                          files_per_batch=-(-len(docs.inputFiles()) // batches))
    return interactions(counts)
