"""Runnable jobs: read a log snapshot, run operators, store or return the result."""
