"""Operators on the hand-built log, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from querylens.operators import behaviour, chains, cohorts, dashboard, marts, results
from tests import fixture

D = Decimal


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def t(spark):
    return fixture.frames(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ctr_by_query(t):
    assert rows(behaviour.ctr_by_query(t["queries"], t["click_events"])) == [("spark", 3, 2, D("66.67"))]


def test_zero_result_rate_daily(t):
    assert rows(behaviour.zero_result_rate_daily(t["queries"])) == [
        (d("2024-01-08"), 2, 0, D("0.00")), (d("2024-01-07"), 1, 0, D("0.00")),
        (d("2024-01-01"), 4, 2, D("50.00"))]


def test_reformulation_chains(t):
    out = {r["query_id"]: r for r in chains.reformulation_chains(t["queries"]).collect()}
    assert len(out) == 7
    assert out[101]["depth"] == 2
    assert out[102]["depth"] == 3 and list(out[102]["reformulation_path"]) == [100, 101, 102]
    assert all(out[q]["depth"] == 1 for q in (100, 103, 104, 105, 106))


def test_session_funnel(t):
    got = rows(behaviour.session_funnel(t["sessions"], t["queries"], t["click_events"]))
    assert got == [(0, 1, 1, D("100.00"), None), (1, 2, 1, D("50.00"), D("0.00")),
                   (2, 1, 1, D("100.00"), D("60.00")), (3, 1, None, None, D("60.00"))]


def test_position_bias(t):
    got = rows(results.position_bias(t["search_results"], t["click_events"]))
    assert got == [(1, 5, 3, D("60.00"), D("51.7")), (2, 5, 2, D("40.00"), D("302.5")),
                   (3, 5, 1, D("20.00"), None)]


def test_cohort_retention_corrected(t):
    got = rows(cohorts.cohort_retention(t["users"], t["queries"]))
    assert got == [(d("2024-01-01"), 0, 3, 2, D("66.67")), (d("2024-01-01"), 1, 3, 2, D("66.67")),
                   (d("2024-01-08"), None, 1, 0, D("0.00"))]


def test_cohort_retention_literal(t):
    got = rows(cohorts.cohort_retention_literal(t["users"], t["queries"]))
    assert got == [(d("2024-01-01"), 0, 2, 2, D("100.00")), (d("2024-01-01"), 1, 2, 2, D("100.00")),
                   (d("2024-01-01"), None, 1, 0, D("0.00")), (d("2024-01-08"), None, 1, 0, D("0.00"))]


def test_dwell_distribution(t):
    got = rows(behaviour.dwell_distribution(t["click_events"]))
    assert [g[0] for g in got] == ["no_return", "<5s (bounce)", "5–30s", "30s–2min", "2–10min",
                                   ">10min (deep read)"]
    assert all(g[1] == 1 and g[2] == D("16.67") for g in got)


def test_daily_summary_first_day(t):
    stg = marts.stage_query_events(t["queries"], t["sessions"], t["users"], t["click_events"])
    day = marts.daily_summary(stg).where("summary_date = DATE'2024-01-01'").first()
    assert (day["total_queries"], day["unique_users"], day["unique_sessions"]) == (4, 2, 2)
    assert (day["zero_result_queries"], day["zero_result_rate"]) == (2, D("0.5000"))
    assert (day["abandoned_queries"], day["total_clicks"], day["overall_ctr"]) == (0, 4, D("0.5000"))
    assert (day["avg_response_time_ms"], day["p95_response_time_ms"]) == (D("250.00"), D("385.00"))
    assert (day["reformulation_queries"], day["reformulation_rate"]) == (2, D("0.5000"))


def test_dash_top_queries(t):
    got = rows(dashboard.dash_top_queries(t["queries"], t["click_events"]))
    assert got[:4] == [("spark", 3, D("166.7"), "informational"), ("mail", 2, D("0.0"), "navigational"),
                       ("spark examples", 1, D("0.0"), "informational"),
                       ("spark guide", 1, D("100.0"), "informational")]


def test_dash_session_depth_and_devices(t):
    assert rows(dashboard.dash_session_depth(t["queries"])) == [(1, 2), (2, 1), (3, 1)]
    assert sorted(rows(dashboard.dash_devices(t["queries"], t["users"]))) == [
        ("desktop", 4), ("mobile", 2), ("tablet", 1)]


def test_dash_kpis_both_ways(t):
    assert rows(dashboard.dash_kpis(t["queries"], t["click_events"])) == [
        (10, D("85.7"), D("20.0"), D("25.0"))]
    assert rows(dashboard.dash_kpis_corrected(t["queries"], t["click_events"])) == [
        (7, D("42.9"), D("28.6"), D("40.0"))]


def test_repeated_deliveries_count_once(spark, t):
    """Every row delivered twice changes no metric."""
    doubled = t["queries"].unionByName(t["queries"])
    clicks2 = t["click_events"].unionByName(t["click_events"])
    assert rows(dashboard.dash_kpis(doubled, clicks2)) == rows(dashboard.dash_kpis(t["queries"], t["click_events"]))
    assert rows(behaviour.session_funnel(t["sessions"], doubled, clicks2)) == \
        rows(behaviour.session_funnel(t["sessions"], t["queries"], t["click_events"]))
    assert rows(results.position_bias(t["search_results"], clicks2)) == \
        rows(results.position_bias(t["search_results"], t["click_events"]))
