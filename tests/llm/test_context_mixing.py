"""Scores against word counts in plain Python, and as probabilities."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from querylens.llm import context_mixing as module
from querylens.llm.context_mixing import score_texts

from .corpus import ODD_TEXTS, SCHEMA, WORD, lower_ascii, table


def _texts(rng, size):
    """Made-up texts of syllables."""
    return [" ".join("".join(rng.choices(["th", "an", "ing", "er", "ou", "re"], k=rng.randint(1, 4))) for _ in range(rng.randint(0, 80)))
            for _ in range(size)]


def _check_base(texts, training, rows):
    counts = Counter(w for t in training for w in [*WORD.findall(lower_ascii(t)), ""])
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*WORD.findall(lower_ascii(texts[r.doc_id - 1])), ""]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        assert r.score < 0 and math.isfinite(r.score)


def test_counts_and_base_score(spark, monkeypatch):
    rng = random.Random(1)
    training, texts = _texts(rng, 60) + ODD_TEXTS, _texts(rng, 30) + ODD_TEXTS
    _check_base(texts, training, score_texts(table(spark, texts), table(spark, training)).collect())
    monkeypatch.setattr(module, "BUCKET", 200)
    _check_base(texts, training, score_texts(table(spark, texts), table(spark, training)).collect())


def test_familiar_and_repeated_texts_are_likelier(spark):
    rng = random.Random(2)
    texts = ["thaning erou reing", "xqz zzkq vvvvw", "qpl mnb vcx " * 30, " ".join("".join(rng.choices("qplmnbvcx", k=3)) for _ in range(90))]
    got = {r.doc_id: r.bits_per_byte for r in score_texts(table(spark, texts), table(spark, _texts(rng, 200))).collect()}
    assert got[1] < got[2] and got[3] < got[4] / 2


def test_passages_of_other_texts_are_likelier_than_their_words_in_random_order(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    passage = rng.sample(words, 60)
    training = [" ".join(rng.choices(words, k=40) + passage * (k % 4 == 0) + rng.choices(words, k=40)) for k in range(120)]
    got = {r.doc_id: r for r in score_texts(table(spark, [" ".join(passage), " ".join(sorted(passage))]), table(spark, training)).collect()}
    assert math.isclose(got[1].base_score, got[2].base_score)
    assert got[1].score > got[2].score / 2


def test_probabilities_after_a_context_add_up_to_one():
    runs = np.ones((module.LONGEST, 4), np.uint64)
    weights = np.full((module.LONGEST, module.GATES), 0.6)
    followers = []
    for times in (3, 1):  # A context seen four times, followed by two different words.
        counts = np.full((module.LONGEST, 4), 4)
        counts[1:, 3] = times
        followers.append([v[3] for v in module._by_context(runs, counts, weights)])
    assert math.isclose(followers[0][0] + followers[1][0] + followers[0][1], 1)


def test_spelling_probabilities_of_single_letters_add_up_to_less_than_one():
    counts = np.random.Generator(np.random.PCG64(1)).integers(0, 50, (2, len(module.ORDERS), module.SLOTS)).astype(np.float32)
    model = module.fit_mixing(counts, [b"abc", b"the"])
    words = [b"", *(bytes([k]) for k in range(256) if k != 32)]
    assert (10 ** model.log10(*module._joined(words))).sum() <= 1 + 1e-9


def test_mixing_weights_learn_from_every_word(spark):
    # 120,000 made-up words and a long one.
    words = [b"%x" % (k * 7919) for k in range(120_000)] + [b"y" * 70_000]
    vocabulary = spark.createDataFrame([(w,) for w in words], "word binary")
    _, seen, hits = module._learn_all(vocabulary, len(words), module._bit_counts(vocabulary))
    assert seen.sum() == hits.sum() == 8 * sum(len(w) + 1 for w in words)


def test_context_weights_count_every_context(spark, monkeypatch):
    rng = random.Random(4)
    letters = [chr(97 + k) for k in range(26)]
    training = [" ".join(rng.choices(letters, k=4_000)) for _ in range(300)]
    runs = [Counter() for _ in range(module.LONGEST + 1)]
    for text in training:
        tokens = [*text.split(), ""]
        for size in range(1, module.LONGEST + 1):
            runs[size].update(zip(*(tokens[k:] for k in range(size))))
    want = np.zeros((2, module.LONGEST, module.GATES))
    for size in range(2, module.LONGEST + 1):
        for run, n in runs[size].items():
            if (seen := runs[size - 1][run[:-1]]) > 1:
                want[:, size - 1, min(int(math.log2(seen)), module.GATES - 1)] += n, n == 1
    got, weigh = [], module._context_weights
    monkeypatch.setattr(module, "_context_weights", lambda matched: got.append(weigh(matched)) or got[0])
    score_texts(table(spark, ["a b"]), table(spark, training))
    assert np.allclose(got[0], np.minimum((want[0] - want[1]) / (want[0] + 1), 0.999), atol=1e-4)


def _chunks(spark, texts):
    """Made-up texts as chunks; every third one is not learnt from."""
    rows = [(k, text, k % 3 > 0, True) for k, text in enumerate(texts)]
    return module._in_chunks(spark.createDataFrame(rows, "doc_id long, text string, learnt boolean, scored boolean").repartition(3))


def test_counts_of_runs_equal_plain_counts(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(0, 60))) for _ in range(60)]
    texts += [texts[1], texts[3], "only here", ""]
    runs = Counter()
    for text in (t for k, t in enumerate(texts) if k % 3):
        tokens = [*text.split(), ""]
        runs.update(tuple(tokens[k:k + size]) for size in range(1, module.LONGEST + 1) for k in range(len(tokens) - size + 1))
    chunks = _chunks(spark, texts)
    paired = chunks.join(module._count_pairs(chunks, 2), "chunk")
    for row in paired.join(module._count_longer(paired, 2), "chunk").toArrow().to_pylist():
        t = module._tokens(row)
        longer = module._unpacked(row["longer"], (module.LONGEST - 2) * row["size"]).astype(np.int64).reshape(module.LONGEST - 2, -1)
        times, place = module._times(t, row["singles"], row["pairs"], longer), module._place(t)
        for size in range(1, module.LONGEST + 1):
            for at in np.flatnonzero(place >= size - 1):
                assert times[size - 1, at] == runs[tuple(t.spelt[w].decode() for w in t.which[at - size + 1:at + 1])]


def test_texts_stay_in_place_and_unique_runs_are_not_sent(spark):
    # Made-up words that occur once each, but for one passage of five.
    texts = [" ".join(f"w{k}x{n}" for n in range(400)) + " a b c d e" for k in range(9)]
    chunks = _chunks(spark, texts)
    counts = module._count_pairs(chunks, 2)
    plan = chunks.join(counts.hint("merge"), "chunk")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    for row in chunks.join(counts, "chunk").toArrow().to_pylist():
        t = module._tokens(row)
        repeated = module._unpacked(row["pairs"], row["size"]) & np.uint64(1) == 1
        # a b c, b c d, c d e and d e with the text's end.
        assert len(module._asked(t, 3, t.hashes(), repeated)[0]) == 4 * t.docs.num_rows


def test_nothing_to_learn_or_to_score(spark):
    empty = spark.createDataFrame([], SCHEMA)
    rows = score_texts(table(spark, ["a b", None]), empty).collect()
    assert all(r.train_tokens == 0 and r.base_score == 0 and math.isfinite(r.score) for r in rows)
    assert score_texts(empty, table(spark, ["a"])).count() == 0
