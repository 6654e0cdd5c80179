"""Default run parameters of the reports over the current log snapshot.

Each job accepts its own values; these are the instants the standard reports
are run at for the snapshot that ends on 2024-03-31.
"""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

# Reporting instant of the trailing-window analytics (top texts, recent CTR).
REPORT_AS_OF = dt.datetime(2024, 3, 31, 12, 0, tzinfo=UTC)
# Instant the dashboard export is taken at.
DASHBOARD_AS_OF = dt.datetime(2024, 4, 1, 12, 0, tzinfo=UTC)
# Run date of the nightly marts job.
NIGHTLY_RUN_DATE = dt.date(2024, 3, 31)
# First date recomputed by the incremental daily-summary refresh.
REFRESH_SINCE = dt.date(2024, 1, 10)
# Range of run dates the top-queries backfill covers.
BACKFILL_FIRST = dt.date(2024, 1, 8)
BACKFILL_LAST = dt.date(2024, 3, 31)
# Date range of the gap-free daily series.
SPINE_START = dt.date(2024, 1, 1)
SPINE_END = dt.date(2024, 3, 31)
# Searches from this instant on are scored by models that learn from those before.
MODEL_CUTOFF = dt.datetime(2024, 3, 1, tzinfo=UTC)
# Anonymous users without a session since this instant are erased.
ERASURE_CUTOFF = dt.datetime(2024, 2, 1, tzinfo=UTC)
# End of the first of two loads of the log, after which only changed days are refreshed.
FIRST_LOAD_END = dt.datetime(2024, 3, 15, 6, 0, tzinfo=UTC)
# Run dates whose top-queries windows are compared with the log.
RECONCILED_RUN_DATES = (dt.date(2024, 3, 17), dt.date(2024, 3, 24), dt.date(2024, 3, 31))
