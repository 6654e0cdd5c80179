"""Filter interactions against a plain version that applies every order of filters to every text."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pytest

from querylens.llm import filter_audit
from tests.llm.corpus import ODD_TEXTS, WORD

SCHEMA = "doc_id long, text string, lang string, source string, documents int"
LONG = " ".join(f"word{k}" for k in range(250))
# Made up for the test: texts that fail no, one or several filters.
TEXTS = [LONG, LONG.upper(), LONG + " $", "same " * 300, "short", LONG, "same " * 300, None, "", LONG, *ODD_TEXTS]


def plain(rows, labels):
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    out, shapley = Counter(), Counter()
    for doc_id, text, lang in rows:
        text, words = text or "", WORD.findall(text or "")
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
                 "E": first[text] < doc_id}
        good, toxic = labels.get(doc_id, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                key, fails = (lang or "", order, step), tests[letter]
                removed = fails and not gone
                shapley[lang or "", letter] += removed
                out[key, "redundant"] += fails and gone
                gone = gone or fails
                out[key, "kept"] += not gone
                out[key, "removed"] += removed
                out[key, "unique_fails"] += fails and sum(tests.values()) == 1
                out[key, "good_lost"] += removed and good == 1
                out[key, "toxic_lost"] += removed and toxic == 1
    return {key: tuple(out[key, c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"))
            + (shapley[key[0], key[1][key[2] - 1]],) for key, _ in out}


def collected(df):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in df.collect()}


@pytest.fixture()
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (5, 0, 1), (6, 1, 1), (99, 1, 1), (10, None, None)], "doc_id long, quality int, toxic int")


def write(spark, rows, path):
    full = [(i, text, lang, "s", 1) for i, text, lang in rows]
    spark.createDataFrame(full, SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_smaller_ids_that_arrive_later_take_the_place_of_the_first(spark, labels, scratch):
    rows = [(1 + k, text, ["en", "de", None][k % 3]) for k, text in enumerate(TEXTS)]
    known = {1: (1, 0), 5: (0, 1), 6: (1, 1)}
    path = f"{scratch}/documents.parquet"
    for part in (rows[12:], rows[5:12]):
        write(spark, part, path)
    counts = filter_audit.class_counts(spark, path, labels, f"{scratch}/work", groups=2, files_per_batch=1)
    assert collected(filter_audit.interactions(counts)) == plain(rows[5:], known)
    # New files are added to what was counted before.
    write(spark, rows[:5], path)
    counts = filter_audit.class_counts(spark, path, labels, f"{scratch}/work", groups=2, files_per_batch=1)
    assert collected(filter_audit.interactions(counts)) == plain(rows, known)


def test_empty_table(spark, labels, scratch):
    write(spark, [], f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    assert filter_audit.document_filters(spark, scratch).count() == 0
