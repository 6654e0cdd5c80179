-- Exact latency profile per query category.
WITH q AS (SELECT DISTINCT * FROM queries)
SELECT query_category, COUNT(response_time_ms) AS latencies, AVG(response_time_ms) AS avg_ms,
       quantile_cont(response_time_ms, 0.5) AS p50_ms, quantile_cont(response_time_ms, 0.95) AS p95_ms,
       quantile_cont(response_time_ms, 0.99) AS p99_ms,
       SUM(CASE WHEN response_time_ms > 1000 THEN 1 ELSE 0 END) / NULLIF(COUNT(response_time_ms), 0) AS slow_share
FROM q GROUP BY query_category
