"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from querylens.llm import similar_texts as module
from querylens.llm.similar_texts import connected, drop_similar, similar_texts

from .corpus import ODD_TEXTS, SCHEMA, WORD, lower_ascii, table


def _ngrams(text):
    words = WORD.findall(lower_ascii(text))
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def _expected(texts):
    sets = [_ngrams(t) for t in texts]
    partners = [set() for _ in texts]
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and both >= 0.8 * len(sets[a] | sets[b]) - 1e-9:
            if sets[a] != sets[b]:
                partners[a].add(sets[b])
                partners[b].add(sets[a])
            root[max(find(a), find(b))] = min(find(a), find(b))
    return {i + 1: (find(i) + 1, len(partners[i])) for i in range(len(texts))}


def _families(rng, families, size, edits):
    """Copies of random texts with a few words changed, all made up."""
    texts = []
    for _ in range(families):
        words = [f"w{rng.randrange(5_000)}" for _ in range(rng.randint(20, 120))]
        for _ in range(size):
            copy = list(words)
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(5_000)}"
            texts.append(" ".join(copy))
    return texts


def test_groups_and_links_match_all_pairs(spark):
    texts = ODD_TEXTS * 2 + _families(random.Random(1), 25, 6, 3) + ["one two", "ONE TWO", "two one"]
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(table(spark, texts), recall=0.9999).collect()}
    assert got == _expected(texts)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 16)
    texts = _families(random.Random(2), 1, 120, 2) + _families(random.Random(3), 40, 1, 0)
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(table(spark, texts), recall=0.9999).collect()}
    assert got == _expected(texts)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{k}" for k in range(60))
    docs = table(spark, [text, text + " more", "another one", None, None]).selectExpr("*", "1 AS rep", "2 AS size")
    left = drop_similar(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4, 5]
    assert similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_stays_of_repeated_rows_and_of_rows_without_an_id(spark):
    one, two = " ".join(f"a{k}" for k in range(60)), " ".join(f"b{k}" for k in range(60))
    docs = spark.createDataFrame([(1, one), (1, one), (1, two), (None, two + " end"), (None, one), (None, "c"), (None, None)],
                                 "doc_id long, text string")
    left = [(r.text or "")[:1] for r in drop_similar(spark, docs, "").collect()]
    assert sorted(left) == ["", "a", "b", "c"]


def test_connected_follows_long_chains(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)]
    got = {r.vertex: r.root for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}
