"""Jobs of ``(spark, root)`` that run the live jobs over a snapshot's tables as streams.

Each job streams the snapshot's files with an available-now trigger into a
new folder under the session's checkpoint folder and returns the stored
live table once the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querylens.session import fresh_work_dir
from querylens.sources import LogTables
from querylens.streaming import live
from querylens.streaming.sources import use_rocksdb_state


def _target(spark: SparkSession, purpose: str) -> live.LiveStore:
    use_rocksdb_state(spark)
    return live.LiveStore(fresh_work_dir(spark, purpose))


def stream_query_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the queries log into a stored table, each query once."""
    return live.ingest_distinct(spark, root, "queries", "query_id", _target(spark, "stream-queries"))


def stream_click_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the click log into a stored table, each click once."""
    return live.ingest_distinct(spark, root, "click_events", "click_id",
                                _target(spark, "stream-clicks"))


def stream_zero_result_daily(spark: SparkSession, root: str) -> DataFrame:
    """Live per-day query and zero-result counts."""
    return live.zero_result_daily(spark, root, _target(spark, "stream-zero"))


def stream_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Live hourly volume, zero-result count and mean latency."""
    return live.hourly_volume(spark, root, _target(spark, "stream-hourly"))


def stream_live_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Live headline counts from the query and click streams."""
    return live.live_kpis(spark, root, _target(spark, "stream-kpis"))


def stream_click_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Live per-query counts of prompt (30 min) and later clicks."""
    return live.click_attribution(spark, root, _target(spark, "stream-attribution"))


def stream_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Live daily summary from the query and click streams."""
    t = LogTables(spark, root)
    return live.daily_summary(spark, root, t.sessions, t.users, _target(spark, "stream-summary"))


def stream_sessionize(spark: SparkSession, root: str) -> DataFrame:
    """Live activity sessions per user from the query stream."""
    return live.live_sessions(spark, root, _target(spark, "stream-sessions"))
