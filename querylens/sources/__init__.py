"""Reading, storing and merging tables."""

from querylens.sources.tables import LogTables, distinct_rows, read_table

__all__ = ["LogTables", "distinct_rows", "read_table"]
