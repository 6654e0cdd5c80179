"""querylens: search-log analytics on Spark.

Every operator is a function from DataFrames to a DataFrame, built from Spark's
own DataFrame API so that Catalyst plans, prunes and pushes down the work.

Packages:

* ``sources``   reading, loading, storing and upserting tables
* ``functions`` column helpers: exact rounding, UTC calendar keys, dwell buckets
* ``operators`` behaviour metrics, chains, sessions, click models, quality checks
* ``plans``     staging, marts, the nightly job and the dashboard export
* ``streaming`` Structured Streaming ingest and live aggregates
"""

__version__ = "0.1.0"
