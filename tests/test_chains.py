"""Reformulation chains and roots against a plain-Python walk of the parent links."""

from __future__ import annotations

import datetime as dt

from querylens import schemas
from querylens.operators import chains


def _queries(spark, links):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(qid, qid // 1000, 1, f"q{qid}", f"q{qid}", at + dt.timedelta(seconds=qid), 1,
             parent is not None, parent, 1, 100, "informational") for qid, parent in links]
    return spark.createDataFrame(rows, schemas.QUERIES)


def _walk(links):
    parent = dict(links)
    out = {}
    for q in parent:
        path, cur, seen = [q], q, {q}
        while parent[cur] is not None:
            cur = parent[cur]
            if cur not in parent or cur in seen:
                path = None
                break
            seen.add(cur)
            path.append(cur)
        out[q] = None if path is None else list(reversed(path))
    return out


def _links():
    links = [(1, None), (2, 1), (3, 2), (4, 2), (5, None)]          # branching chain
    links += [(10, 99), (11, 10)]                                     # parent missing from the log
    links += [(20, 21), (21, 20), (22, 21)]                           # two-query cycle and a child of it
    links += [(1000, None)] + [(1000 + i, 1000 + i - 1) for i in range(1, 300)]  # 300-long chain
    return links


def test_chain_roots_match_walk(spark):
    links = _links()
    want = _walk(links)
    got = {r["query_id"]: (r["root_query_id"], r["chain_depth"])
           for r in chains.chain_roots(_queries(spark, links)).collect()}
    assert set(got) == set(want)
    for q, path in want.items():
        assert got[q] == ((path[0], len(path)) if path else (None, None)), q


def test_reformulation_paths_match_walk(spark):
    links = _links()
    want = {q: p for q, p in _walk(links).items() if p}
    out = chains.reformulation_chains(_queries(spark, links).unionByName(_queries(spark, links[:3])))
    got = {r["query_id"]: (r["depth"], list(r["reformulation_path"])) for r in out.collect()}
    assert got == {q: (len(p), p) for q, p in want.items()}
