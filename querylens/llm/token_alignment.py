"""Which tokens of two tokenizers cover the same text, counted over a whole corpus.

Wherever a token of each ends at the same byte, both texts can be cut. The tokens between
two such cuts form a group, and every token of the first tokenizer in a group is linked to
every one of the second. Texts are aligned a few megabytes at a time with Arrow tables;
Spark merges the counts of these portions and hands each portion the totals it needs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from querylens.llm import textbytes
from querylens.llm.byte_pairs import TOKENIZER_FILE, WORDS, MergeList
from querylens.llm.segmentation import MODEL_FILE
from querylens.llm.tables import read_table, stored, with_defaults

_COUNTS = "n_a long, n_b long, n_groups long, n_links long"


class TokenizerPair:
    """A byte-level BPE tokenizer (a) and a SentencePiece model (b), with the bytes that their tokens spell."""

    def __init__(self, description: str, model: bytes):
        merges = MergeList(description)
        plain = {i: token for i, token in merges.bytes_of.items() if i not in merges.special.values()}
        # The ids of such a vocabulary are its merge ranks, so this gives the tokenizer's own tokens.
        self._a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks={t: i for i, t in plain.items()}, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._b_bytes = [self._spelt(k) for k in range(self._b.vocab_size())]
        self.a_length = pa.array([len(plain.get(k, b"")) for k in range(max(plain) + 1)], pa.int64())
        self.b_length = pa.array([len(piece) for piece in self._b_bytes], pa.int64())
        # Every id as text, with what can follow it in a written alignment.
        self.a_text = pa.array([f"{k}{mark}" for k in range(len(self.a_length)) for mark in ",|"], pa.large_string())
        self.b_text = pa.array([f"{k}{mark}" for k in range(len(self.b_length)) for mark in ",;"], pa.large_string())

    def _spelt(self, piece: int) -> bytes:
        text = self._b.id_to_piece(piece)
        return bytes([int(text[3:5], 16)]) if self._b.is_byte(piece) else text.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> tuple[pa.ListArray, pa.ListArray]:
        """The tokens of a blank and each text. Both lists are empty where b does not spell exactly that."""
        filled = [text or "" for text in texts]
        b = self._b.encode(filled, num_threads=1)
        for k, text in enumerate(filled):
            if b"".join(map(self._b_bytes.__getitem__, b[k])) != f" {text}".encode():
                b[k] = []
        a = [self._a.encode_to_numpy(f" {text}", disallowed_special=()) if b[k] else np.zeros(0, np.uint32)
             for k, text in enumerate(filled)]

        def lists(tokens: list, flat: np.ndarray) -> pa.ListArray:
            return pa.LargeListArray.from_arrays(pa.array(np.cumsum([0, *map(len, tokens)])), pa.array(flat))
        return (lists(a, np.concatenate(a).astype(np.int32)),
                lists(b, np.fromiter(chain.from_iterable(b), np.int32)))


@lru_cache(1)
def _loaded(description: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(description, model)


def align(pair: TokenizerPair, texts: list[str | None]) -> tuple[pa.Table, pa.Table]:
    """Align some texts. Returns one row per text and one per distinct pair of linked ids.

    The texts' table has n_a, n_b, n_groups, n_links, groups_sha256 and the lists at (rows
    of the pairs' table) and links (how often the text holds each). The pairs' table has a,
    b and docs, the number of these texts that hold the pair. Repeats of an id within a group
    are counted before tokens are paired, so that a long group of few ids stays small.
    """
    a_lists, b_lists = pair.encode(texts)
    a, b = pc.list_flatten(a_lists), pc.list_flatten(b_lists)
    # Both tokenizations of a text have equally many bytes. So with all texts laid end to
    # end, an end position stands for the text and the place in it.
    a_end, b_end = pc.cumulative_sum(pair.a_length.take(a)), pc.cumulative_sum(pair.b_length.take(b))
    shared = pa.table({"end": a_end}).join(pa.table({"end": b_end}), "end", join_type="inner", use_threads=False)
    cuts = np.sort(shared["end"].to_numpy())
    a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
    text_of = np.zeros(len(cuts), np.int64)
    text_of[a_group] = pc.list_parent_indices(a_lists)

    a_ids = pa.table({"group": a_group, "a": a}).group_by(["group", "a"], use_threads=False).aggregate([([], "count_all")])
    b_ids = pa.table({"group": b_group, "b": b}).group_by(["group", "b"], use_threads=False).aggregate([([], "count_all")])
    links = a_ids.join(b_ids, "group", join_type="inner", left_suffix="_a", right_suffix="_b", use_threads=False)
    held = (pa.table({"text": text_of[links["group"].to_numpy()], "a": links["a"], "b": links["b"],
                      "links": pc.multiply(links["count_all_a"], links["count_all_b"])})
            .group_by(["text", "a", "b"], use_threads=False).aggregate([("links", "sum")]))
    pairs = held.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["a", "b", "docs"])

    def code(of: pa.Table) -> np.ndarray:
        return of["a"].to_numpy().astype(np.int64) << 32 | of["b"].to_numpy()
    order = np.argsort(code(pairs))
    pairs = pairs.take(order)
    text = held["text"].to_numpy()
    by_text = np.argsort(text, kind="stable")
    ends = pa.array(np.cumsum([0, *np.bincount(text, minlength=len(texts))]), pa.int32())
    at = np.searchsorted(code(pairs), code(held)[by_text]).astype(np.int32)
    times = held["links_sum"].to_numpy()[by_text]
    rows = pa.table({
        "n_a": pc.list_value_length(a_lists), "n_b": pc.list_value_length(b_lists),
        "n_groups": np.bincount(text_of, minlength=len(texts)),
        "n_links": np.diff(np.concatenate(([0], np.cumsum(times)))[ends]),
        "groups_sha256": _digests(pair, a, b, a_group, b_group, text_of, len(texts)),
        "at": pa.ListArray.from_arrays(ends, pa.array(at)), "links": pa.ListArray.from_arrays(ends, pa.array(times))})
    return rows, pairs


def _digests(pair: TokenizerPair, a: pa.Array, b: pa.Array, a_group: np.ndarray, b_group: np.ndarray,
             text_of: np.ndarray, texts: int) -> list[str]:
    """SHA-256 of every text's groups, written as ``a1,a2|b1;a3|b2,b3``; '' for a text without tokens."""
    def coded(ids: pa.Array, group: np.ndarray) -> np.ndarray:
        return 2 * ids.to_numpy().astype(np.int64) + (np.diff(group, append=-1) != 0)

    a_before, b_before = (np.cumsum(np.bincount(g, minlength=len(text_of))) for g in (a_group, b_group))
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.concatenate(([0], b_before))[a_group]] = coded(a, a_group)
    order[np.arange(len(b)) + a_before[b_group]] = coded(b, b_group) + len(pair.a_text)
    written = pa.chunked_array([pair.a_text, pair.b_text]).combine_chunks().take(pa.array(order))
    _, offsets, data = written.buffers()
    starts = np.frombuffer(offsets, np.int64)[:len(written) + 1]
    last = np.concatenate(([0], (a_before + b_before)))[np.searchsorted(text_of, np.arange(texts + 1))]
    return [hashlib.sha256(data[i:j - 1]).hexdigest() if j > i else ""
            for i, j in zip(starts[last[:-1]].tolist(), starts[last[1:]].tolist())]


def aligned(docs: DataFrame, tokenizer_file: str, model_file: str, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """How the tokens of two tokenizers align in every text, and how common the linked ids are.

    ``tokenizer_file`` describes a byte-level BPE tokenizer (a), ``model_file`` is a
    SentencePiece model (b), which puts a blank before a text; so does a here. Special tokens
    are plain text. The count of a pair of ids is the number of rows whose texts link them.

    Returns one row per row of ``docs``: doc_id, the numbers of tokens, groups and links (n_a,
    n_b, n_groups, n_links), n_best (links whose pair is as common as any of its a id),
    count_sum (the counts of all links added up) and groups_sha256, a digest of the groups.
    Null and empty texts, and those that b does not spell exactly, have zeros and an empty digest.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as description, open(model_file, "rb") as model:
        files = spark.sparkContext.broadcast((description.read(), model.read()))
    rows = with_defaults(docs, doc_id=id_column, text=text_column)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _loaded(*files.value)
        first = TaskContext.get().partitionId() << 32
        for number, (batch, _) in enumerate(textbytes.steps(batches, "text")):
            texts, pairs = align(pair, batch.column("text").to_pylist())
            # The portion's pairs travel with its first text.
            ends = pa.array([0, *[len(pairs)] * len(batch)], pa.int32())
            found = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                [pairs[c].combine_chunks().cast(pa.int32()) for c in pairs.column_names], pairs.column_names))
            columns = {"portion": pa.array(np.full(len(batch), first + number)), "doc_id": batch.column("doc_id")}
            columns |= {c: texts[c].combine_chunks() for c in texts.column_names} | {"pairs": found}
            for count in ("n_a", "n_b"):
                columns[count] = columns[count].cast(pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    texts = stored(rows.mapInArrow(
        run, f"portion long, doc_id {id_type}, {_COUNTS}, groups_sha256 string, at array<int>, links array<long>, "
             "pairs array<struct<a: int, b: int, docs: int>>"), "aligned-texts")
    pairs = (texts.select(F.col("portion").alias("portion"), F.posexplode("pairs").alias("at", "pair"))
             .select("portion", "at", "pair.*"))
    totals = (pairs.groupBy("a", "b").agg(F.sum("docs").alias("count"))
              .withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a"))))
    answers = pairs.join(totals, ["a", "b"]).select("portion", "at", "count", "best")

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        size = len(answers)
        count, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
        count[answers["at"].to_numpy()] = answers["count"].to_numpy()
        best[answers["at"].to_numpy()] = answers["best"].to_numpy()
        ends = np.cumsum([0, *pc.list_value_length(texts["at"]).to_numpy()])
        at, links = (pc.list_flatten(texts[c]).to_numpy() for c in ("at", "links"))
        sums = {name: np.diff(np.concatenate(([0], np.cumsum(links * of[at])))[ends])
                for name, of in (("n_best", best), ("count_sum", count))}
        kept = texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        return pa.table({**{c: kept[c] for c in kept.column_names}, **sums, "groups_sha256": texts["groups_sha256"]})

    return (texts.drop("pairs").groupBy("portion").cogroup(answers.groupBy("portion"))
            .applyInArrow(add_up, f"doc_id {id_type}, {_COUNTS}, n_best long, count_sum long, groups_sha256 string"))


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """The alignment of all ``documents`` between TOKENIZER_FILE and MODEL_FILE in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned(read_table(spark, root, "documents"), os.path.join(folder, TOKENIZER_FILE), os.path.join(folder, MODEL_FILE))
