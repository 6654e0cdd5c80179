"""Live jobs: restart from saved progress, out-of-order and repeated deliveries."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from querylens import schemas
from querylens.streaming.state import PROMPT_WINDOW_US, attribution_rows


def _split(spark, src, dest, name, parts):
    """Copy a table into ``parts`` files in arrival order, repeats included."""
    df = spark.read.schema(schemas.TABLES[name]).parquet(f"{src}/{name}.parquet")
    rows = df.withColumn("_part", F.pmod(F.xxhash64("*"), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = f"{dest}/{name}/part{i}"
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, src, live_root, name, part_dirs, upto):
    target = f"{live_root}/{name}.parquet"
    os.makedirs(target, exist_ok=True)
    for p in part_dirs[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(f"{target}/{os.path.basename(p)}-{f}"):
                os.link(f"{p}/{f}", f"{target}/{os.path.basename(p)}-{f}")


class _State:
    """The part of a group's state that the fold uses."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_numbers_stay_whole_when_a_query_and_its_clicks_arrive_apart():
    # pandas turns the whole numbers of a batch with gaps into floats.
    batch = pd.DataFrame({
        "query_id": [1, 1], "kind": ["q", "c"], "submitted_us": [5.0, None], "result_count": [3.0, None],
        "response_time_ms": [None, None], "is_reformulation": [False, None], "user_id": [7.0, None],
        "session_id": [8.0, None], "query_day": [19_000.0, None], "click_id": [None, 10.0], "clicked_us": [None, 6.0]})
    late = batch.iloc[1:].assign(click_id=11.0, clicked_us=PROMPT_WINDOW_US + 6.0)
    held = _State()
    list(attribution_rows((1,), iter([batch]), held))
    assert all(isinstance(v, int) for v in (held.get[1], held.get[2], held.get[5], held.get[6], held.get[7]))
    (row,) = attribution_rows((1,), iter([late]), held)
    assert row.values.tolist() == [[1, 1, 1, 6]]
