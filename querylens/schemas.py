"""Declared schemas of the raw log tables, the small inputs and the marts."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(),
    "TIMESTAMP": TimestampType(), "DATE": DateType(), "BOOLEAN": BooleanType(),
    "DOUBLE": DoubleType(), "DECIMAL(5,4)": DecimalType(5, 4), "DECIMAL(8,2)": DecimalType(8, 2),
    "DECIMAL(10,2)": DecimalType(10, 2),
}


def _schema(columns: str) -> StructType:
    """A nullable schema from ``"name TYPE, name TYPE, ..."`` with the types above."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

USERS = _schema(
    "user_id BIGINT, user_type STRING, country_code STRING, device_type STRING, "
    "first_seen_at TIMESTAMP, last_seen_at TIMESTAMP")
SESSIONS = _schema(
    "session_id BIGINT, user_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, "
    "session_source STRING, platform STRING")
QUERIES = _schema(
    "query_id BIGINT, session_id BIGINT, user_id BIGINT, query_text STRING, "
    "query_text_normalized STRING, submitted_at TIMESTAMP, query_position INT, "
    "is_reformulation BOOLEAN, parent_query_id BIGINT, result_count INT, "
    "response_time_ms INT, query_category STRING")
SEARCH_RESULTS = _schema(
    "result_id BIGINT, query_id BIGINT, url STRING, domain STRING, title STRING, "
    "rank INT, result_type STRING, relevance_score DECIMAL(5,4)")
CLICK_EVENTS = _schema(
    "click_id BIGINT, query_id BIGINT, result_id BIGINT, user_id BIGINT, "
    "clicked_at TIMESTAMP, dwell_time_ms INT, is_last_click BOOLEAN")
STATEMENT_LOG = _schema(
    "logged_at TIMESTAMP, statement STRING, exec_ms DOUBLE, rows BIGINT")
TERMS = _schema("category STRING, term STRING")
INTEREST = _schema("term STRING, day DATE, interest INT")
REFINEMENTS = _schema("category STRING, suffix STRING")

DAILY_SUMMARY = _schema(
    "summary_date DATE, total_queries BIGINT, unique_users BIGINT, unique_sessions BIGINT, "
    "zero_result_queries BIGINT, zero_result_rate DECIMAL(5,4), abandoned_queries BIGINT, "
    "abandonment_rate DECIMAL(5,4), total_clicks BIGINT, overall_ctr DECIMAL(5,4), "
    "avg_response_time_ms DECIMAL(8,2), p95_response_time_ms DECIMAL(8,2), "
    "reformulation_queries BIGINT, reformulation_rate DECIMAL(5,4)")
# The stored marts as delivered declare counts as INT; they widen to BIGINT on read.
DAILY_SUMMARY_STORED = _schema(
    "summary_date DATE, total_queries INT, unique_users INT, unique_sessions INT, "
    "zero_result_queries INT, zero_result_rate DECIMAL(5,4), abandoned_queries INT, "
    "abandonment_rate DECIMAL(5,4), total_clicks INT, overall_ctr DECIMAL(5,4), "
    "avg_response_time_ms DECIMAL(8,2), p95_response_time_ms DECIMAL(8,2), "
    "reformulation_queries INT, reformulation_rate DECIMAL(5,4)")
TOP_QUERIES = _schema(
    "query_text_normalized STRING, window_start DATE, window_end DATE, search_volume BIGINT, "
    "unique_users BIGINT, ctr DECIMAL(5,4), avg_dwell_ms DECIMAL(10,2), "
    "zero_result_count BIGINT, rank INT")
TOP_QUERIES_STORED = _schema(
    "query_text_normalized STRING, window_start DATE, window_end DATE, search_volume INT, "
    "unique_users INT, ctr DECIMAL(5,4), avg_dwell_ms DECIMAL(10,2), "
    "zero_result_count INT, rank INT")
DEVICE_BREAKDOWN = _schema(
    "summary_date DATE, device_type STRING, platform STRING, query_count BIGINT, "
    "ctr DECIMAL(5,4), zero_result_rate DECIMAL(5,4)")
PIPELINE_RUNS = _schema(
    "run_id STRING, run_at TIMESTAMP, pipeline_name STRING, rows_processed BIGINT, "
    "duration_ms BIGINT, status STRING, error_message STRING")

RAW_LOG = {
    "users": USERS,
    "sessions": SESSIONS,
    "queries": QUERIES,
    "search_results": SEARCH_RESULTS,
    "click_events": CLICK_EVENTS,
}

TABLES = {
    **RAW_LOG,
    "statement_log": STATEMENT_LOG,
    "terms": TERMS,
    "interest": INTEREST,
    "refinements": REFINEMENTS,
    "summary_prior": DAILY_SUMMARY_STORED,
    "top_queries_prior": TOP_QUERIES_STORED,
}

# Column that identifies a row; rows that share it are repeated deliveries.
ROW_KEYS = {
    "users": "user_id",
    "sessions": "session_id",
    "queries": "query_id",
    "search_results": "result_id",
    "click_events": "click_id",
}
