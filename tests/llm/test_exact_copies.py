"""Exact copies against a dictionary of lower-cased texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from querylens.llm.exact_copies import drop_exact_copies, exact_copies

from .corpus import ODD_TEXTS, SCHEMA, lower_ascii, table


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower_ascii(text)].append(doc_id)
    return sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for i in ids)


def test_copies_match_a_dictionary_of_texts(spark):
    texts = ODD_TEXTS * 2 + ["Same Text", "same text", "SAME TEXT", "É", "é"] + ["hot copy"] * 300
    docs = table(spark, texts)
    got = exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(map(tuple, got.collect())) == _expected(enumerate(texts, 1))


def test_colliding_hashes_do_not_join_texts(spark):
    texts = ["a", "b", "b", "c", None]
    got = exact_copies(table(spark, texts), hashed=lambda text: b"same for all....")
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got.collect()) == [
        (1, 1, 1), (2, 3, 2), (3, 3, 2), (4, 4, 1), (5, 5, 1)]


def test_smallest_id_can_stay_and_other_values_are_refused(spark):
    got = exact_copies(table(spark, ["t", "t"]), keep="smallest")
    assert {(r.doc_id, r.keep_id) for r in got.collect()} == {(1, 1), (2, 1)}
    with pytest.raises(ValueError):
        exact_copies(table(spark, ["t"]), keep="first")


def test_one_row_stays_of_repeated_rows_and_of_rows_without_an_id(spark):
    rows = [(1, "a"), (1, "A"), (1, "b"), (None, "b"), (None, "c"), (None, "c"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r.doc_id, lower_ascii(r.text)) for r in drop_exact_copies(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(1, "a"), (1, "b"), (None, "c"), (None, "")], key=str)


def test_empty_table_and_clashing_columns(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = table(spark, ["t", "T", "u"]).selectExpr("*", "1 AS print", "2 AS keep_id", "3 AS count", "4 AS kept")
    left = drop_exact_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3]
