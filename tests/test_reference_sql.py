"""Each report against its reference SQL in DuckDB, over the sf0.01 tables."""

from __future__ import annotations

import importlib

import pytest

from querylens.operators.sql import available, reference_sql
from tests.compare import assert_same_rows

_PLAN_MODULES = ["querylens.plans.reports", "querylens.plans.derived", "querylens.plans.marts",
                 "querylens.plans.loading", "querylens.plans.live", "querylens.plans.publishing",
                 "querylens.plans.erasure", "querylens.plans.refreshing"]


def _job(name):
    for module_name in _PLAN_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ImportError:
            continue
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, sf001, name):
    df = _job(name)(spark, sf001)
    assert_same_rows(df, sf001, reference_sql(name))


@pytest.mark.parametrize("name", available())
def test_matches_reference_on_odd_rows(spark, odd, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    df = _job(name)(spark, odd)
    assert_same_rows(df, odd, reference_sql(name))
