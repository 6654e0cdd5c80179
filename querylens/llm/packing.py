"""Best-fit packing of documents into training sequences, with conflicts."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from querylens.llm.tables import read_table, stored, with_defaults

CAPACITY = 2048
# Pieces that one task packs together, on average. A few hundred fill their bins nearly as well as all would.
GROUP = 2_000


class _Bins:
    """Open bins of one group, ordered by the room that is left in them.

    Every bin carries two bit maps: the sources of its documents and the texts that they
    are copies of. Each source and text of the group has a bit of its own.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._open: list[tuple[int, int]] = []
        self._sources: list[int] = []
        self._clusters: list[int] = []
        self._bits: dict[tuple[str, int], int] = {}

    def _bit(self, kind: str, value: int | None) -> int:
        return 0 if value is None else 1 << self._bits.setdefault((kind, value), len(self._bits))

    def place(self, size: int, source: int | None, cluster: int | None) -> tuple[int, int]:
        """The bin that the piece goes to, and where in it: the tightest bin without a conflict, or a new one."""
        source, cluster = self._bit("source", source), self._bit("cluster", cluster)
        at = bisect_left(self._open, (size, -1))
        while at < len(self._open):
            room, bin_ = self._open[at]
            if not (self._sources[bin_] & source or self._clusters[bin_] & cluster):
                del self._open[at]
                break
            at += 1
        else:
            room, bin_ = self._capacity, len(self._sources)
            self._sources.append(0)
            self._clusters.append(0)
        self._sources[bin_] |= source
        self._clusters[bin_] |= cluster
        if room > size:
            insort(self._open, (room - size, bin_))
        return bin_, self._capacity - room


def _pack_groups(capacity: int):
    """A function over pieces sorted by group and falling size: each one's bin and position."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, bins = None, _Bins(capacity)
        for batch in batches:
            placed = []
            for its_group, size, source, cluster in zip(
                    *(batch.column(c).to_pylist() for c in ("pack", "n_words", "source", "cluster"))):
                if its_group != group:
                    group, bins = its_group, _Bins(capacity)
                placed.append(bins.place(size, source, cluster))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "first_word", "n_words", "pack")),
                 pa.array([b for b, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                ["doc_id", "piece", "first_word", "n_words", "pack", "bin", "position"])

    return pack


def count_words(text: Column) -> Column:
    """Number of runs other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, id_column: str = "doc_id",
                   text_column: str = "text", source_column: str = "source",
                   cluster_column: str | None = None) -> DataFrame:
    """Places every document in a bin of ``capacity`` words, as full as can be.

    A document longer than a bin is cut into pieces of a whole bin and a rest. Pieces are
    placed from the longest to the shortest, each in the fullest bin that has room for it
    and holds neither another document of the same source nor a copy of the same text
    (equal words, ignoring case and white space). ``cluster_column`` can name a column that
    is equal for near-copies as well, such as the class_id of similar texts; documents
    without a value there are compared by their words. Where one source or text dominates, its pieces get bins
    of their own. Documents are spread at random over groups that are packed apart.

    Returns one row per piece: doc_id, piece (from 0), first_word, n_words, bin_id and
    position (of its first word in the bin). A document without words has one piece of
    length 0. Documents whose source is null conflict by text alone.
    """
    given = {"given": cluster_column} if cluster_column else {}
    rows = with_defaults(docs, doc_id=id_column, text=text_column, source=source_column, **given)
    words = F.trim(F.regexp_replace(F.lower("text"), r"[\x20\x09-\x0D]+", " "))
    cluster = F.when(F.length(words) > 0, F.xxhash64(words))
    if cluster_column:
        cluster = F.when(F.col("given").isNotNull(), F.xxhash64("given")).otherwise(cluster)
    sizes = stored(rows.select(
        "doc_id", count_words(F.col("text")).alias("total"),
        F.when(F.col("source").isNotNull(), F.xxhash64("source")).alias("source"),
        cluster.alias("cluster")), "packing-sizes")
    groups = max(1, sizes.count() // GROUP)
    pieces = (sizes.select(
        "doc_id", "total", "source", "cluster", F.pmod(F.xxhash64("doc_id", "total"), F.lit(groups)).alias("pack"),
        F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("total") / capacity) - 1, F.lit(0)).cast("int"))).alias("piece"))
        .withColumn("first_word", F.col("piece").cast("long") * capacity)
        .withColumn("n_words", F.least(F.lit(capacity).cast("long"), F.col("total") - F.col("first_word"))))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (pieces.repartition("pack").sortWithinPartitions("pack", F.desc("n_words"), "doc_id", "piece")
            .mapInArrow(_pack_groups(capacity), f"doc_id {kind}, piece int, first_word long, n_words long, "
                                                "pack long, bin long, position long")
            .select("doc_id", "piece", "first_word", "n_words",
                    F.format_string("%d-%d", "pack", "bin").alias("bin_id"), "position"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed into bins of CAPACITY words."""
    return pack_documents(read_table(spark, root, "documents"))


def pack_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The places of ``docs`` in training sequences."""
    return pack_documents(docs)
