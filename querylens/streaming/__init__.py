"""Structured Streaming jobs: exactly-once ingest and live aggregates of the log."""
