"""Packed bins: complete, disjoint, within capacity and without conflicts."""

from __future__ import annotations

import random
from collections import defaultdict

from querylens.llm import packing
from querylens.llm.packing import pack_documents

from .corpus import ODD_TEXTS, SCHEMA, WORD, table


def _check(docs, capacity):
    rows = docs.collect()
    pieces = pack_documents(docs, capacity).collect()
    by_doc, by_bin = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_bin[p.bin_id].append(p)
    text, source = {r.doc_id: r.text for r in rows}, {r.doc_id: r.source for r in rows}
    assert by_doc.keys() == text.keys()
    for doc_id, own in by_doc.items():
        own.sort(key=lambda p: p.piece)
        assert [p.piece for p in own] == list(range(len(own)))
        assert [p.first_word for p in own] == [k * capacity for k in range(len(own))]
        assert sum(p.n_words for p in own) == len(WORD.findall(text[doc_id] or ""))
    for own in by_bin.values():
        at = 0
        for p in sorted((p for p in own if p.n_words), key=lambda p: p.position):
            assert p.position == at
            at += p.n_words
        assert at <= capacity
        filled = [p for p in own if source[p.doc_id] is not None]
        assert len({source[p.doc_id] for p in filled}) == len(filled)
        texts = [text[p.doc_id].lower() for p in own if text[p.doc_id]]
        assert len(set(texts)) == len(texts)
    return pieces


def test_random_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 60)
    rng = random.Random(1)
    rows = [(i, " ".join(["w%d" % rng.randrange(9)] * rng.randint(0, 70)), "en",
             rng.choice([None, "hot", "hot", *"abcdefghijklmnop"]), 0) for i in range(300)]
    _check(spark.createDataFrame(rows, SCHEMA), 50)


def test_odd_texts_and_empty_table(spark):
    _check(table(spark, ODD_TEXTS * 2), 64)
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tightest_compatible_bin_is_found():
    bins = packing._Bins(10)
    assert bins.place(7, 1, 1) == (0, 0)
    assert bins.place(6, 2, 2) == (1, 0)
    assert bins.place(3, 1, 3) == (1, 6)  # the first bin is tighter but holds the same source
    assert bins.place(3, 3, 1) == (2, 0)  # and now the same text
    assert bins.place(3, 3, 4) == (0, 7)


def test_copies_with_other_white_space_and_given_clusters_are_kept_apart(spark):
    docs = spark.createDataFrame([(1, "a b", "s1", 7), (2, " A\n\tb ", "s2", None), (3, "a  b", "s3", None), (4, "c d", "s4", 7)],
                                 "doc_id long, text string, source string, class_id long")
    bins = {r.doc_id: r.bin_id for r in pack_documents(docs, 100).collect()}
    assert len({bins[1], bins[2], bins[3]}) == 3
    bins = {r.doc_id: r.bin_id for r in pack_documents(docs, 100, cluster_column="class_id").collect()}
    assert bins[1] != bins[4] and bins[2] != bins[3]
