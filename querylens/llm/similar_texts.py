"""Similarity join of texts on word n-grams, by chosen paths."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from querylens.llm import textbytes
from querylens.llm.tables import HashFilter, kept_rows, read_table, stored, with_defaults

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
# A bucket is split on one more shared n-gram while it is larger than BLOCK, LEVELS times at most.
LEVELS = 3
BLOCK = 256
# Width of the slices in which n-grams of a block are compared: 4 MB each.
_SLICE = 2048


def runs_needed(recall: float = RECALL, similarity: float = SIMILARITY) -> int:
    """Runs after which a pair of the given similarity has met with probability ``recall``.

    Two texts choose the same n-gram with the probability of their similarity, so they
    stay together over all levels with at least its power.
    """
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** LEVELS))


def _ngrams(texts: textbytes.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every n-gram of lower-cased words; a shorter text is one n-gram."""
    data = textbytes.LOWER[texts.data]
    words = textbytes.words(texts)
    hashes = textbytes.SpanHasher(data)(words.begin, words.end)
    grams, first = textbytes.windows(hashes, words.row, WORDS)
    count = words.per_row(len(texts))
    short = np.flatnonzero((count > 0) & (count < WORDS))
    starts = np.concatenate(([0], np.cumsum(count)))
    whole = np.array([np.bitwise_xor.reduce(textbytes.scramble(
        hashes[starts[r]:starts[r] + count[r]] + np.arange(count[r], dtype=np.uint64))) for r in short], np.uint64)
    if not len(short):
        return grams, words.row[first]
    row = np.concatenate((words.row[first], short))
    order = np.argsort(row, kind="stable")
    return np.concatenate((grams, whole))[order], row[order]


def _sets(texts: textbytes.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows with n-grams, where each one's set starts, and all sets without repeats."""
    grams, row = _ngrams(texts)
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    grams, row = grams[new], row[new]
    rows, starts = np.unique(row, return_index=True)
    return rows, np.append(starts, len(grams)), grams


def _sketch(docs: DataFrame, functions: int) -> DataFrame:
    """For every text with words, a hash of its set of n-grams and the n-grams that it chooses."""
    seeds = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, functions, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in textbytes.steps(batches, "text"):
            grams, row = _ngrams(texts)
            if not len(row):
                continue
            rows, begin = np.unique(row, return_index=True)
            chosen = np.stack([np.minimum.reduceat(textbytes.scramble(grams ^ seed), begin)
                               for seed in seeds], axis=1).view(np.int64)
            prints = [np.add.reduceat(textbytes.scramble(grams + np.uint64(k)), begin).view(np.int64) for k in (1, 2)]
            ends = np.arange(0, chosen.size + 1, functions, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), *map(pa.array, prints),
                 pa.ListArray.from_arrays(ends, pa.array(chosen.ravel()))], ["doc_id", "print1", "print2", "chosen"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"doc_id {kind}, print1 long, print2 long, chosen array<long>")


def _buckets(classes: DataFrame, runs: int) -> DataFrame:
    """The last bucket of every text in every run, if another text is in it: rep, run, bucket, size."""
    left = classes.select("rep", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("chosen", r * LEVELS + 1, LEVELS))).alias("run", "chosen"))
    left, found = left.withColumn("bucket", F.lit(0).cast("long")), []
    for level in range(LEVELS):
        left = left.withColumn("bucket", F.xxhash64("run", F.lit(level), "bucket", F.col("chosen")[level]))
        sizes = left.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        left = stored(left.join(sizes, "bucket"), "similar-buckets")
        last = F.lit(level == LEVELS - 1)
        found.append(left.where(last | (F.col("size") <= BLOCK)).select("rep", "run", "bucket", "size"))
        left = left.where(F.col("size") > BLOCK).drop("size")
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole


def _similar_pairs(sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sets with at least that Jaccard similarity, each pair once."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[gram] > 1
    column = (np.cumsum(times > 1) - 1)[gram[shared]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[shared][order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, _SLICE):
        a, b = np.searchsorted(column, (at, at + _SLICE))
        holds = np.zeros((len(sets), _SLICE), np.float32)
        holds[owner[a:b], column[a:b] - at] = 1
        common += holds @ holds.T
    enough = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    return np.nonzero(np.triu(enough, 1))


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``size`` positions is connected to."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def _compare_blocks(similarity: float):
    """A function over rows sorted by tile: each text's new links there, and a text it is connected to.

    A pair that shares an earlier run's bucket was counted there.
    """
    def compare(tile: pa.Table) -> pa.RecordBatch | None:
        sets = [np.frombuffer(s, np.uint32) for s in tile["grams"].to_pylist()]
        a, b = _similar_pairs(sets, similarity)
        side, run, own = (tile[c].to_numpy() for c in ("side", "run", "own"))
        across = (side[a] != side[b]) | own[a]
        a, b = a[across], b[across]
        if not len(a):
            return None
        met = np.stack(tile["met"].to_numpy())[:, :run[0]]
        new = ~((met[a] == met[b]) & (met[a] != 0)).any(axis=1)
        links = np.bincount(np.concatenate((a[new], b[new])), minlength=len(sets))
        linked = np.unique(np.concatenate((a, b)))
        rep = tile["rep"].combine_chunks()
        return pa.RecordBatch.from_arrays(
            [rep.take(pa.array(linked)), pa.array(links[linked]),
             rep.take(pa.array(_roots(len(sets), a, b)[linked]))], ["rep", "links", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            tile = batch.column("tile").to_numpy()
            cuts = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist(), len(tile)]
            if rest and rest[-1].column("tile")[-1].as_py() != tile[0]:
                if (out := compare(pa.Table.from_batches(rest))) is not None:
                    yield out
                rest = []
            for begin, end in zip(cuts[:-2], cuts[1:-1]):
                if (out := compare(pa.Table.from_batches([*rest, batch.slice(begin, end - begin)]))) is not None:
                    yield out
                rest = []
            rest.append(batch.slice(cuts[-2]))
        if rest and (out := compare(pa.Table.from_batches(rest))) is not None:
            yield out

    return run


def connected(edges: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex is connected to: columns vertex and root.

    ``edges`` has columns a and b. Each round takes over the smallest root among the
    neighbours and then that root's own root, so long chains halve every time.
    """
    both = stored(edges.where("a != b").select("a", "b").union(edges.where("a != b").select("b", "a")).distinct(), "edges")
    roots = stored(both.groupBy(F.col("a").alias("vertex")).agg(F.least("a", F.min("b")).alias("root")), "roots")
    while True:
        near = (both.join(roots, both["b"] == roots["vertex"]).groupBy("a").agg(F.min("root").alias("near")))
        closer = roots.join(near, roots["vertex"] == near["a"]).select(
            "vertex", F.col("root").alias("before"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("vertex").alias("top"), F.col("root").alias("above"))
        new = stored(closer.join(above, F.col("root") == F.col("top"), "left")
                     .select("vertex", "before", F.least("root", "above").alias("root")), "roots")
        roots = new.select("vertex", "root")
        if new.where("root != before").isEmpty():
            return roots


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents whose texts have at least ``similarity`` of their word n-grams in common.

    Similarity is the Jaccard index of the sets of lower-cased five-word runs. In every
    run, texts are split by the n-gram that a random order puts first, again and again
    while a bucket is large; all pairs of a last bucket are compared exactly, in blocks
    that different tasks hold. Texts with the same n-grams are compared once. A null text
    or one without words has no similar text.

    Returns one row per document: doc_id, class_id (the smallest id of all documents that
    it is connected to by links) and n_links (how many other sets of n-grams are similar to
    its own).
    """
    runs = runs_needed(recall, similarity)
    rows = with_defaults(docs, doc_id=id_column, text=text_column).where("doc_id IS NOT NULL")
    # An id that occurs with several texts is judged by one of them.
    prints = stored(_sketch(rows, runs * LEVELS).dropDuplicates(["doc_id"]), "similar-prints")
    key = ["print1", "print2"]
    classes = stored(prints.groupBy(key).agg(F.min("doc_id").alias("rep"), F.any_value("chosen").alias("chosen")),
                     "similar-classes")
    buckets = stored(_buckets(classes, runs), "similar-members")
    met = buckets.groupBy("rep").agg(F.map_from_entries(F.collect_list(F.struct("run", "bucket"))).alias("by_run")).select(
        "rep", F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(
            F.try_element_at("by_run", r), F.lit(0))).alias("met"))

    wanted = HashFilter.of(met.select(F.xxhash64("rep").alias("hash")))
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = pa.array(shared.value.holds(batch.column("hash").to_numpy()))
            for part, texts in textbytes.steps(iter([batch.filter(hit)]), "text"):
                at, starts, grams = _sets(texts)
                short = (grams >> np.uint64(32)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(at)),
                     pa.array([short[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())],
                    ["rep", "grams"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    grams = rows.withColumn("hash", F.xxhash64("doc_id")).mapInArrow(sets, f"rep {kind}, grams binary")
    content = stored(met.join(grams, "rep").groupBy("rep").agg(
        F.any_value("met").alias("met"), F.min("grams").alias("grams")), "similar-sets")

    sides = F.ceil(F.col("size") / BLOCK).cast("int")
    side = F.pmod(F.xxhash64("rep"), F.col("sides")).cast("int")
    tiles = (buckets.withColumn("sides", sides).withColumn("side", side)
             .withColumn("opposite", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
             .select("rep", "run", "side", F.xxhash64(
                 "bucket", F.least("side", "opposite"), F.greatest("side", "opposite")).alias("tile"),
                 (F.col("side") == F.col("opposite")).alias("own")))
    found = stored(tiles.join(content, "rep").repartition("tile").sortWithinPartitions("tile")
                   .mapInArrow(_compare_blocks(similarity), f"rep {kind}, links long, other {kind}"), "similar-links")

    links = found.groupBy("rep").agg(F.sum("links").alias("n_links"))
    roots = connected(found.select(F.col("rep").alias("a"), F.col("other").alias("b")))
    outcome = (classes.select(*key, "rep").join(links, "rep", "left")
               .join(roots.withColumnRenamed("vertex", "rep"), "rep", "left")
               .select(*key, F.coalesce("root", "rep").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    placed = prints.select("doc_id", *key).join(outcome, key).select("doc_id", "class_id", "n_links")
    return (rows.select("doc_id").distinct().join(placed, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-copies among all ``documents``."""
    return similar_texts(read_table(spark, root, "documents"))


def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that stay when one of every group of near-copies is kept."""
    return kept_rows(docs, lambda rows: similar_texts(rows).withColumn("kept", F.col("class_id") == F.col("doc_id")))
