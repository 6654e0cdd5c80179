-- Click-through of searches with results by response-time band.
WITH q AS (SELECT DISTINCT * FROM queries), cq AS (SELECT DISTINCT query_id FROM click_events),
b AS (
  SELECT CASE WHEN response_time_ms IS NULL THEN 5 WHEN response_time_ms < 100 THEN 0
              WHEN response_time_ms < 200 THEN 1 WHEN response_time_ms < 500 THEN 2
              WHEN response_time_ms < 1000 THEN 3 ELSE 4 END AS o,
         cq.query_id IS NOT NULL AS clicked
  FROM q LEFT JOIN cq ON cq.query_id = q.query_id WHERE q.result_count > 0),
g AS (SELECT o, COUNT(*) AS queries, COUNT(*) FILTER (WHERE clicked) AS clicked_queries FROM b GROUP BY o)
SELECT CASE o WHEN 0 THEN '<100ms' WHEN 1 THEN '100-200ms' WHEN 2 THEN '200-500ms' WHEN 3 THEN '500ms-1s'
              WHEN 4 THEN '>=1s' ELSE 'unknown' END AS latency_band,
       queries, clicked_queries,
       CAST(((20000 * clicked_queries + queries) // (2 * queries)) / 100.0 AS DECIMAL(5,2)) AS ctr_pct
FROM g ORDER BY o
