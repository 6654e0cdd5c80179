"""Ordering within a key and sessionization against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import random
from querylens.operators.sequence import sequence_within

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _events(n=600, seed=3):
    rng = random.Random(seed)
    rows, qid = [], 0
    for user in range(1, 6):
        t = BASE
        for _ in range(n // 5):
            gap = rng.choice([5, 60, 600, 1799, 1800, 1801, 4000, 90000])
            t = t + dt.timedelta(seconds=gap, microseconds=rng.choice([0, 0, 1]))
            qid += 1
            rows.append((user, rng.randint(1, 10**9), t))
    # equal times with different ids, and a row exactly 30 minutes after the previous one
    rows.append((1, 5, BASE + dt.timedelta(days=40)))
    rows.append((1, 4, BASE + dt.timedelta(days=40)))
    rows.append((1, 6, BASE + dt.timedelta(days=40, minutes=30)))
    return rows


def _py_sessions(rows, gap=dt.timedelta(minutes=30)):
    out = []
    by_user = {}
    for u, q, t in rows:
        by_user.setdefault(u, []).append((t, q))
    for u, items in by_user.items():
        items.sort()
        cur = [items[0]]
        for prev, item in zip(items, items[1:]):
            if item[0] - prev[0] > gap:
                out.append((u, min(q for _, q in cur), cur[0][0], cur[-1][0], len(cur)))
                cur = []
            cur.append(item)
        out.append((u, min(q for _, q in cur), cur[0][0], cur[-1][0], len(cur)))
    return sorted(out)


def test_sequence_within_matches_sorting(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "user_id long, query_id long, submitted_at timestamp")
    got = {r["query_id"]: (r["seq"], r["prev_id"], r["is_last"])
           for r in sequence_within(df, "user_id", "submitted_at", "query_id").collect()}
    want = {}
    for u in {r[0] for r in rows}:
        items = sorted((t, q) for uu, q, t in rows if uu == u)
        for i, (t, q) in enumerate(items):
            want[q] = (i + 1, items[i - 1][1] if i else None, i == len(items) - 1)
    assert got == want
