"""Live sessions and the snapshots of live tables, over many batches and restarts."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F
from querylens.streaming import live
from querylens.streaming.sources import Changelog

COLUMNS = ["user_id", "session_key", "started_at", "ended_at", "query_count"]


def _queries(spark):
    """Made-up searches of three users, one of whom never pauses at midnight."""
    rng, rows = random.Random(5), []
    for user in (1, 2, None, 1 << 60):
        at = dt.datetime(2024, 1, 1, 20, tzinfo=dt.timezone.utc)
        for _ in range(60):
            at += dt.timedelta(minutes=rng.choice([1, 20, 30] if user == 1 else [1, 30, 31, 500]))
            rows.append((len(rows) + 1, 1, user, "a", "a", at, 1, False, None, 1, 1, None))
    rng.shuffle(rows)
    return rows


def test_snapshots_hold_the_current_rows(spark, scratch):
    log, want = Changelog(f"{scratch}/log", ["k"], ["part"], compact_every=3), {}
    for batch in range(8):
        rows = [(k, k % 2, 10 * batch + k) for k in range(batch % 4, 5)]
        want |= {k: v for k, _, v in rows}
        log.write_batch(spark.createDataFrame(rows, "k long, part int, v long"), batch)
    assert {r.k: r.v for r in log.latest(spark).collect()} == want
    assert {r.k: r.v for r in log.latest(spark, where=F.col("part") == 1).collect()} == {k: v for k, v in want.items() if k % 2}
    assert {r.k: r.v for r in log.latest(spark, before=4).collect()} == {0: 0, 1: 11, 2: 22, 3: 33, 4: 34}

    # A snapshot without its mark of completeness was stopped: it is passed over.
    spark.createDataFrame([(0, 99, 7)], "k long, v long, _batch long").withColumn("part", F.lit(0)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("part").parquet(f"{scratch}/log.snapshots/7-stopped")
    assert {r.k: r.v for r in log.latest(spark).collect()} == want

    # Batches before the last snapshot are not read.
    plan = log.latest(spark)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*_batch#\d+L? > 5\)", plan)
