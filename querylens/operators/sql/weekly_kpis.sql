-- Headline figures per Monday week.
WITH q AS (SELECT DISTINCT * FROM queries), cq AS (SELECT DISTINCT query_id FROM click_events),
f AS (
  SELECT CAST(date_trunc('week', CAST(timezone('UTC', q.submitted_at) AS DATE)) AS DATE) AS week_start,
         q.result_count, cq.query_id IS NOT NULL AS clicked
  FROM q LEFT JOIN cq ON cq.query_id = q.query_id),
g AS (
  SELECT week_start, COUNT(*) AS queries, SUM(CASE WHEN clicked THEN 1 ELSE 0 END) AS clicked_queries,
         SUM(CASE WHEN result_count = 0 THEN 1 ELSE 0 END) AS zero_result_queries,
         SUM(CASE WHEN result_count > 0 AND NOT clicked THEN 1 ELSE 0 END) AS abandoned_queries,
         SUM(CASE WHEN result_count > 0 THEN 1 ELSE 0 END) AS with_results
  FROM f GROUP BY week_start)
SELECT week_start, queries, CAST(clicked_queries AS BIGINT) AS clicked_queries,
       CAST(zero_result_queries AS BIGINT) AS zero_result_queries,
       CAST(abandoned_queries AS BIGINT) AS abandoned_queries,
       CAST(((20000 * clicked_queries + queries) // (2 * queries)) / 100.0 AS DECIMAL(5,2)) AS ctr_pct,
       CAST(((20000 * zero_result_queries + queries) // (2 * queries)) / 100.0 AS DECIMAL(5,2)) AS zero_pct,
       CASE WHEN with_results > 0 THEN CAST(((20000 * abandoned_queries + with_results) // (2 * with_results)) / 100.0 AS DECIMAL(5,2)) END AS abandon_pct
FROM g ORDER BY week_start
