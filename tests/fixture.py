"""A hand-built search log small enough to check by hand.

All rows are made up for the tests. It covers queries with several clicks,
every dwell bucket, an empty session (14), a user without searches (4),
searches before a user's first-seen time (3), a session across a week
boundary (12) and a child query submitted before its parent (102).
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from querylens import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


USERS = [
    (1, "registered", "US", "desktop", ts("2024-01-01 00:00:00"), None),
    (2, "anonymous", "GB", "mobile", ts("2024-01-03 00:00:00"), None),
    (3, "anonymous", "US", "tablet", ts("2024-01-08 00:00:00"), None),
    (4, "registered", "DE", "desktop", ts("2024-01-02 00:00:00"), None),
]
SESSIONS = [
    (10, 1, None, None, "organic", "web"),
    (11, 1, None, None, "direct", "web"),
    (12, 2, None, None, "organic", "ios"),
    (13, 3, None, None, "referral", "android"),
    (14, 2, None, None, "direct", "ios"),
]
_Q = [
    (100, 10, 1, "Spark", "2024-01-01 10:01:00", 1, False, None, 3, 100, "informational"),
    (101, 10, 1, "spark guide", "2024-01-01 10:02:00", 2, True, 100, 3, 200, "informational"),
    (102, 10, 1, "spark examples", "2024-01-01 10:01:30", 3, True, 101, 0, 300, "informational"),
    (103, 11, 1, "spark", "2024-01-08 09:01:00", 1, False, None, 3, 120, "informational"),
    (104, 12, 2, "SPARK", "2024-01-07 23:59:30", 1, False, None, 3, 80, "informational"),
    (105, 12, 2, "mail", "2024-01-08 00:00:30", 2, False, None, 3, 320, "navigational"),
    (106, 13, 3, "mail", "2024-01-01 12:01:00", 1, False, None, 0, 400, "navigational"),
]
QUERIES = [(qid, sid, uid, text, text.lower().strip(), ts(at), pos, ref, parent, rc, rt, cat)
           for (qid, sid, uid, text, at, pos, ref, parent, rc, rt, cat) in _Q]
SEARCH_RESULTS = [
    (qid * 10 + rank, qid, f"https://example.test/{qid}/{rank}", "example.test", None, rank,
     "organic", Decimal("0.5000"))
    for qid in (100, 101, 103, 104, 105) for rank in (1, 2, 3)
]
_C = [(1, 100, 1001, 4999), (2, 100, 1002, 5000), (3, 100, 1003, None), (4, 101, 1011, 30000),
      (5, 103, 1031, 120000), (6, 103, 1032, 600000)]
CLICK_EVENTS = [(cid, qid, rid, None, ts("2024-01-08 12:00:00"), dwell, None)
                for cid, qid, rid, dwell in _C]

TABLES = {
    "users": USERS, "sessions": SESSIONS, "queries": QUERIES,
    "search_results": SEARCH_RESULTS, "click_events": CLICK_EVENTS,
}


def write_fixture(spark: SparkSession, folder: str, extra: dict | None = None) -> str:
    """Write the fixture tables as ``<name>.parquet`` folders under ``folder``."""
    rows = dict(TABLES)
    rows.update(extra or {})
    for name, data in rows.items():
        spark.createDataFrame(data, schemas.TABLES[name]).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def frames(spark: SparkSession) -> dict:
    return {name: spark.createDataFrame(data, schemas.TABLES[name]) for name, data in TABLES.items()}
