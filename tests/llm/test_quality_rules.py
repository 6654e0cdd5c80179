"""Text counts against plain Python, and the verdicts on made-up junk."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from querylens.llm.quality_rules import drop_low_quality, fit_accuracies, judge_quality

from .corpus import ODD_TEXTS, SCHEMA, WORD, table


def _counts(text):
    text = text or ""
    words = WORD.findall(text)
    triples = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered))


def test_counts_match_plain_python(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choice(["a", "b", "é", " ", "\n", "|"]) for _ in range(400)) for _ in range(40)]
    got = {r.doc_id: r for r in judge_quality(table(spark, texts)).collect()}
    for i, text in enumerate(texts, 1):
        r, want = got[i], _counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_junk_is_told_from_prose(spark):
    rng = random.Random(6)
    syllables = ["an", "re", "ti", "on", "sha", "ble", "or", "ed"]

    def prose():
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(["", "", "", "."])
                        for _ in range(120))

    clean = [prose() for _ in range(180)]
    junk = [" ".join(w + "&&&" for w in prose().split()) for _ in range(8)]
    junk += [" ".join(w.upper() + "!!" for w in prose().split()) for _ in range(8)]
    docs = table(spark, clean + junk)
    assert sorted(r.doc_id for r in drop_low_quality(spark, docs, "").collect()) == list(range(1, 181))


def test_accuracies_of_planted_votes_are_found():
    rng = np.random.default_rng(7)
    good = rng.random(20_000) < 0.9
    says_bad = rng.random((20_000, 4)) < np.where(good[:, None], 0.02, [[0.9, 0.8, 0.7, 0.6]])
    posterior = fit_accuracies((~says_bad).astype(float), np.ones(20_000))
    assert ((posterior >= 0.5) == good).mean() > 0.98


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
