-- The 25 most searched texts since 2024-03-24 12:00 UTC, ranked among all texts.
WITH q AS (SELECT DISTINCT * FROM queries),
t AS (
  SELECT query_text_normalized AS query, COUNT(*) AS search_volume,
         AVG(result_count) AS avg_results_shown,
         SUM(response_time_ms) AS lat_sum, COUNT(response_time_ms) AS lat_n,
         RANK() OVER (ORDER BY COUNT(*) DESC) AS popularity_rank
  FROM q WHERE submitted_at >= TIMESTAMPTZ '2024-03-24 12:00:00+00'
  GROUP BY query_text_normalized)
SELECT query, search_volume, avg_results_shown,
       CAST(CASE WHEN lat_n > 0 THEN (2 * lat_sum + lat_n) // (2 * lat_n) END AS BIGINT) AS avg_latency_ms,
       CAST(popularity_rank AS INTEGER) AS popularity_rank
FROM t ORDER BY search_volume DESC, query ASC NULLS LAST LIMIT 25
