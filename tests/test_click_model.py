"""The position-based click model against the same EM written in plain Python."""

from __future__ import annotations

import random

from querylens.operators import click_model
from querylens.operators.click_model import fit_position_model


def _python_em(stats, rounds, init=0.5):
    theta = {r: init for r, _, _, _, _ in stats}
    alpha = {(q, d): init for _, q, d, _, _ in stats}
    for _ in range(rounds):
        ex, at, nr, ni = {}, {}, {}, {}
        for r, q, d, n, c in stats:
            th, al = theta[r], alpha[(q, d)]
            denom = 1 - th * al
            e = c + (n - c) * (th * (1 - al) / denom if denom > 0 else 0.0)
            a = c + (n - c) * (al * (1 - th) / denom if denom > 0 else 0.0)
            ex[r] = ex.get(r, 0) + e
            nr[r] = nr.get(r, 0) + n
            at[(q, d)] = at.get((q, d), 0) + a
            ni[(q, d)] = ni.get((q, d), 0) + n
        theta = {r: ex[r] / nr[r] for r in ex}
        alpha = {k: at[k] / ni[k] for k in at}
    return theta, alpha


def test_em_matches_python(spark):
    # Impressions drawn from a known model: examination falls with rank, appeal varies by item.
    rng = random.Random(11)
    exam = {1: 0.9, 2: 0.6, 3: 0.4, 4: 0.25}
    items = [(f"text{i}", f"site{i % 3}.test") for i in range(12)] + [(None, "site0.test")]
    appeal = {it: rng.uniform(0.1, 0.9) for it in items}
    stats = []
    for r, th in exam.items():
        for q, d in items:
            n = rng.randint(20, 60)
            c = sum(rng.random() < th * appeal[(q, d)] for _ in range(n))
            stats.append((r, q, d, n, c))
    df = spark.createDataFrame(stats, "rank int, query_text_normalized string, domain string, n long, c long")
    theta_s, alpha_s = fit_position_model(df, rounds=8)
    theta_p, alpha_p = _python_em(stats, 8)
    for row in theta_s.collect():
        assert abs(row["probability"] - theta_p[row["rank"]]) < 1e-9
    for row in alpha_s.collect():
        assert abs(row["probability"] - alpha_p[(row["query_text_normalized"], row["domain"])]) < 1e-9
    fitted = {row["rank"]: row["probability"] for row in theta_s.collect()}
    assert fitted[1] > fitted[2] > fitted[3] > fitted[4]


def test_texts_are_stored_once_whatever_the_number_of_rounds(spark, monkeypatch):
    stored, materialize = [], click_model.materialize
    monkeypatch.setattr(click_model, "materialize", lambda df, purpose: (stored.append(df.columns), materialize(df, purpose))[1])
    stats = spark.createDataFrame([(1, "a", "x.test", 4, 1), (2, "a", "x.test", 4, 0), (1, None, "x.test", 4, 1)],
                                  "rank int, query_text_normalized string, domain string, n long, c long")
    fit_position_model(stats, rounds=3)
    assert sum("query_text_normalized" in columns for columns in stored) == 1
