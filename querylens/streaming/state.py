"""Per-query state for live metrics that need a query and its clicks together.

Queries and clicks arrive as two streams in any relative order, with
repeats and unbounded lateness, so a stream-stream join with a watermark
would drop data. Instead both streams are unioned into one event stream, and
a streaming aggregation by ``query_id`` keeps each query's fields and its
clicks, each as first delivered. Every batch emits the queries it touched as
they are now. All of it runs as DataFrame operations: a call of Python per
query would take longer than the rest of the job.

:func:`attribution_rows` is the same fold for one query in plain Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

# Stands for a missing whole number. pandas turns numbers into floats where some are missing,
# and floats merge ids above 2**53.
MISSING = -(1 << 63)
PROMPT_WINDOW_US = 30 * 60 * 1_000_000
QUERY_FIELDS = ("user_id", "session_id", "submitted_at", "result_count", "response_time_ms", "is_reformulation")


def queries_with_clicks(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per query id that a batch touches: ``query`` with its fields, NULL until it arrives, and all its ``clicks``.

    Both also hold in ``batch_at`` the time of the batch that brought them first. Repeats are
    told apart inside the query's own state: a state of all ids seen would cost more than the rest.
    """
    batch_at = F.current_timestamp().alias("batch_at")
    q = queries.select("query_id", F.struct(batch_at, *QUERY_FIELDS).alias("query"))
    c = clicks.select("query_id", F.struct("click_id", batch_at, "clicked_at").alias("click"))
    rows = q.unionByName(c, allowMissingColumns=True).groupBy("query_id").agg(
        F.min("query").alias("query"), F.array_sort(F.collect_set("click")).alias("delivered"))
    first = F.filter("delivered", lambda click, at: (at == 0) | ~click["click_id"].eqNullSafe(
        F.get("delivered", at - 1)["click_id"]))
    return rows.select("query_id", "query", first.alias("clicks"))


def _counts(present: Column, clicks: Column) -> dict[str, Column]:
    shown = F.col("query.result_count")
    return {"queries": present, "clicks": F.when(present, F.size(clicks)), "clicked": present & (F.size(clicks) > 0),
            "zero": present & (shown == 0), "abandoned": present & (shown > 0) & (F.size(clicks) == 0)}


def kpi_changes(rows: DataFrame) -> DataFrame:
    """What the batch changed in each query's share of the headline counts."""
    now = F.current_timestamp()
    after = _counts(F.col("query").isNotNull(), F.col("clicks"))
    before = _counts(F.coalesce(F.col("query.batch_at") != now, F.lit(False)),
                     F.filter("clicks", lambda click: click["batch_at"] != now))

    def number(value: Column) -> Column:
        return F.coalesce(value.cast("bigint"), F.lit(0))

    return rows.select(*((number(after[name]) - number(before[name])).alias(f"d_{name}") for name in after))


def click_times(rows: DataFrame) -> DataFrame:
    """Per query: clicks within 30 minutes of the search, later clicks, first prompt click."""
    start = F.col("query.submitted_at")
    end = start + F.make_dt_interval(secs=F.lit(PROMPT_WINDOW_US // 1_000_000))
    times = F.col("clicks.clicked_at")
    prompt = F.filter(times, lambda at: (at >= start) & (at <= end))
    return rows.where(F.col("query").isNotNull()).select(
        "query_id", F.size(prompt).cast("bigint").alias("prompt_clicks"),
        F.size(F.filter(times, lambda at: at > end)).cast("bigint").alias("late_clicks"),
        F.array_min(prompt).alias("first_click_at"))


_QUERY_NUMBERS = ("submitted_us", "result_count", "response_time_ms", "user_id", "session_id", "query_day")


def _none(v):
    return None if v is None or v is pd.NA or v == MISSING or (isinstance(v, float) and pd.isna(v)) else v


def _fold(state: GroupState, pdfs: Iterator[pd.DataFrame]) -> tuple[dict, dict, bool]:
    if state.exists:
        (has_q, sub, rc, rt, ref, uid, sid, day, ids, times) = state.get
        cur = dict(has_query=has_q, submitted_us=sub, result_count=rc, response_time_ms=rt,
                   is_reformulation=ref, user_id=uid, session_id=sid, query_day=day,
                   clicks=dict(zip(ids or [], times or [])))
    else:
        cur = dict(has_query=False, submitted_us=None, result_count=None, response_time_ms=None,
                   is_reformulation=None, user_id=None, session_id=None, query_day=None, clicks={})
    before = dict(cur, clicks=dict(cur["clicks"]))
    for pdf in pdfs:
        qrows = pdf[pdf["kind"] == "q"]
        if len(qrows) and not cur["has_query"]:
            first = qrows.iloc[0]
            reformulation = _none(first["is_reformulation"])
            cur.update({c: _int(_none(first[c])) for c in _QUERY_NUMBERS}, has_query=True,
                       is_reformulation=None if reformulation is None else bool(reformulation))
        for cid, cus in pdf.loc[pdf["kind"] == "c", ["click_id", "clicked_us"]].itertuples(index=False):
            cur["clicks"].setdefault(int(cid), _int(_none(cus)))
    ids = sorted(cur["clicks"])
    state.update((cur["has_query"], cur["submitted_us"], cur["result_count"],
                  cur["response_time_ms"], cur["is_reformulation"], cur["user_id"],
                  cur["session_id"], cur["query_day"], ids, [cur["clicks"][i] for i in ids]))
    changed = (cur["has_query"] != before["has_query"]) or (cur["clicks"] != before["clicks"])
    return before, cur, changed


def _int(v):
    return None if v is None else int(v)


def attribution_rows(key, pdfs, state: GroupState):
    _, after, changed = _fold(state, pdfs)
    if changed and after["has_query"]:
        sub = after["submitted_us"]
        times = [t for t in after["clicks"].values() if t is not None]
        prompt = [t for t in times if sub <= t <= sub + PROMPT_WINDOW_US]
        late = [t for t in times if t > sub + PROMPT_WINDOW_US]
        yield pd.DataFrame([[key[0], len(prompt), len(late), min(prompt) if prompt else None]],
                           columns=["query_id", "prompt_clicks", "late_clicks", "first_click_us"])
