"""Language and toxicity on made-up languages and insults, by accuracy on rows not learnt from."""

from __future__ import annotations

import random

import numpy as np
import pytest

from querylens.llm.language import identify
from querylens.llm.toxicity import fit_nnpu, score_toxicity, without_toxic

from .corpus import ODD_TEXTS, SCHEMA, table

SYLLABLES = {"en": ["th", "an", "ing", "er", "ou"], "de": ["sch", "ung", "ei", "ß", "ver"], "fr": ["é", "eau", "ai", "le", "ç"]}


def _prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def _languages(spark, rng, size):
    rows = [(i, _prose(rng, lang, rng.randint(3, 60)), lang, "s", 0)
            for i, lang in enumerate(rng.choices(list(SYLLABLES), k=size))]
    return spark.createDataFrame(rows, SCHEMA)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    unseen = _languages(spark, rng, 300)
    got = identify(unseen, _languages(spark, rng, 300)).join(unseen, "doc_id").collect()
    assert len(got) == 300
    assert sum(r.lang == r.lang_pred for r in got) >= 295
    assert all(0 <= r.score <= 1 for r in got)


def test_texts_without_letters_are_undetermined(spark):
    texts = ODD_TEXTS + ["123 !?", "ж"]
    got = {r.doc_id: r.lang_pred for r in identify(table(spark, texts), _languages(spark, random.Random(2), 60)).collect()}
    for i, text in enumerate(texts, 1):
        assert (got[i] == "und") == (not any(c.isalpha() for c in text or "")), text


def test_nothing_to_learn_a_language_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert {r.lang_pred for r in identify(table(spark, ["some text", None]), empty).collect()} == {"und"}
    assert identify(empty, _languages(spark, random.Random(3), 20)).count() == 0


@pytest.fixture(scope="module")
def insulting(spark):
    """Made-up prose; every fifth text has a made-up insult in one of thirty words."""
    rng, rows, labels = random.Random(4), [], []
    for i in range(900):
        words = _prose(rng, "en", rng.randint(30, 200)).split()
        toxic = int(i % 5 == 0)
        for k in range(0, len(words) * toxic, 30):
            words[k] = rng.choice(["blorgface", "snarkwit", "grumbleton"])
        rows.append((i, " ".join(words), "en", "s", 0))
        labels.append((i, toxic))
    return (spark.createDataFrame(rows, SCHEMA),
            spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_toxicity_of_unseen_texts(insulting):
    docs, labels = insulting
    got = score_toxicity(docs, labels.where("doc_id < 600")).join(labels, "doc_id").where("doc_id >= 600").collect()
    assert len(got) == 300
    assert sum(r.toxic == r.predicted for r in got) >= 294
    assert all(0 <= r.score <= 1 for r in got)


def test_toxic_rows_go_whatever_their_id(insulting):
    docs, labels = insulting
    predicted = {r.doc_id for r in score_toxicity(docs, labels).where("predicted = 1").collect()}
    without_id = docs.selectExpr("CAST(NULL AS long) AS doc_id", "text", "lang", "source", "CAST(doc_id AS int) AS n_chars")
    left = without_toxic(docs.selectExpr("doc_id", "text", "lang", "source", "CAST(doc_id AS int) AS n_chars").unionByName(without_id), labels)
    kept = [r.n_chars for r in left.where("doc_id IS NULL").collect()]
    assert predicted and len(kept) > 100 and len(predicted & set(kept)) < len(predicted) / 10


def test_toxicity_of_odd_texts_and_without_labels(spark, insulting):
    docs, labels = insulting
    odd = table(spark, ODD_TEXTS)
    got = score_toxicity(odd.unionByName(docs.selectExpr("doc_id + 100 AS doc_id", "text", "lang", "source", "n_chars")),
                         labels.selectExpr("doc_id + 100 AS doc_id", "toxic"))
    assert {r.predicted for r in got.where("doc_id < 100").collect()} == {0}
    assert {r.score for r in score_toxicity(odd, labels.limit(0)).collect()} < {0.0, 1e-20} or all(
        r.score < 1e-9 for r in score_toxicity(odd, labels.limit(0)).collect())
    assert score_toxicity(odd.limit(0), labels).count() == 0


def test_unlabelled_positives_do_not_spoil_the_fit():
    rng = np.random.default_rng(5)
    toxic = rng.random(4_000) < 0.2
    confirmed = toxic & (rng.random(4_000) < 0.3)
    row = np.flatnonzero(np.where(toxic, rng.random(4_000) < 0.95, rng.random(4_000) < 0.02))
    weights = fit_nnpu(row, np.zeros(len(row), int), np.ones(len(row)), confirmed.astype(float),
                       np.ones(4_000), prior=0.2)
    assert weights[-1] < 0 < weights[-1] + weights[0]
