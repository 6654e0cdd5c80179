"""Dashboard CSV files: header, quoting, NULLs and a typed round trip."""

from __future__ import annotations

import datetime as dt
import os

from querylens.sources import dashboard_files
from tests import fixture


def test_export_round_trip(spark, scratch):
    t = fixture.frames(spark)
    # A made-up query text that needs quoting: comma, quote and line break.
    odd = [(200, 10, 1, 'a,b "c"\nd', 'a,b "c"\nd', fixture.ts("2024-01-08 10:00:00"), 1, False,
            None, 3, 100, None)]
    queries = t["queries"].unionByName(spark.createDataFrame(odd, t["queries"].schema))
    out = f"{scratch}/dash"
    counts = dashboard_files.export_dashboard(spark, queries, t["search_results"], t["click_events"],
                                              t["users"], out, dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc))
    assert {r["file"]: r["row_count"] for r in counts.collect()}["data_kpis"] == 1
    for name in dashboard_files.DASHBOARD_FILES:
        assert os.path.isfile(f"{out}/{name}.csv")
    header = open(f"{out}/data_top_queries.csv", encoding="utf-8").readline().strip()
    assert header == "query_text_normalized,searches,ctr_pct,query_category"
    back = dashboard_files.read_dashboard_csv(spark, out, "data_top_queries").collect()
    assert ('a,b "c"\nd', 1, None) in [(r[0], r[1], r[3]) for r in back]
    raw = open(f"{out}/data_top_queries.csv", encoding="utf-8").read()
    assert '"a,b ""c""\nd"' in raw
    kpis = dashboard_files.read_dashboard_csv(spark, out, "data_kpis").first()
    assert str(kpis["overall_ctr"]) == "75.0"


def test_blank_text_and_null_stay_apart(spark, scratch):
    rows = [("", 1), (None, 2), ('a "b"\nc', 3), (" ", 4)]
    dashboard_files.write_csv_file(spark, spark.createDataFrame(rows, "t string, n int"), f"{scratch}/x.csv")
    assert [tuple(r) for r in dashboard_files.read_csv(spark, f"{scratch}/x.csv", "t string, n int").collect()] == rows
