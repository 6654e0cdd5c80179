"""Dwell-time buckets for clicks.

Bounds in milliseconds, and the two label sets: the analytics labels use an
en dash (U+2013) in three ranges, the dashboard labels an ASCII hyphen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (upper bound in ms, exclusive; analytics label; dashboard label), in order.
# The first entry is for a NULL dwell (the user never came back).
DWELL_BUCKETS = [
    (None, "no_return", "No return"),
    (5_000, "<5s (bounce)", "Under 5s"),
    (30_000, "5–30s", "5-30s"),
    (120_000, "30s–2min", "30s-2min"),
    (600_000, "2–10min", "2-10min"),
    (float("inf"), ">10min (deep read)", "Over 10min"),
]


def dwell_bucket_order(dwell_ms: Column) -> Column:
    """0 for NULL dwell, then 1..5 by lower bound."""
    expr = F.when(dwell_ms.isNull(), F.lit(0))
    for i, (upper, _, _) in enumerate(DWELL_BUCKETS[1:-1], start=1):
        expr = expr.when(dwell_ms < upper, F.lit(i))
    return expr.otherwise(F.lit(len(DWELL_BUCKETS) - 1))


def bucket_label(order: Column, dashboard: bool = False) -> Column:
    """Label of a bucket number produced by :func:`dwell_bucket_order`."""
    pick = 2 if dashboard else 1
    expr = None
    for i, bucket in enumerate(DWELL_BUCKETS):
        expr = F.when(order == i, F.lit(bucket[pick])) if expr is None else expr.when(order == i, F.lit(bucket[pick]))
    return expr
