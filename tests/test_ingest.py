"""Typed load of the raw log: how exact repeats are removed."""

from __future__ import annotations

from querylens import schemas
from querylens.sources import ingest
from tests.fixture import frames


def test_rows_are_distributed_before_repeats_are_removed(spark):
    plan = ingest.typed_rows(frames(spark)["search_results"], schemas.RAW_LOG["search_results"])._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan.partition("Exchange")[0]
    assert "Aggregate" not in plan.partition("Exchange")[2]
