-- Headline row counted once per query.
WITH q AS (SELECT DISTINCT * FROM queries), cq AS (SELECT DISTINCT query_id FROM click_events),
f AS (SELECT q.result_count, cq.query_id IS NOT NULL AS clicked FROM q LEFT JOIN cq ON cq.query_id = q.query_id),
a AS (
  SELECT COUNT(*) AS queries, SUM(CASE WHEN clicked THEN 1 ELSE 0 END) AS clicked,
         SUM(CASE WHEN result_count = 0 THEN 1 ELSE 0 END) AS zero,
         SUM(CASE WHEN result_count > 0 AND NOT clicked THEN 1 ELSE 0 END) AS abandoned,
         SUM(CASE WHEN result_count > 0 THEN 1 ELSE 0 END) AS with_results
  FROM f)
SELECT queries AS total_queries,
       CAST(((2000 * clicked + queries) // (2 * queries)) / 10.0 AS DECIMAL(4,1)) AS overall_ctr,
       CAST(((2000 * zero + queries) // (2 * queries)) / 10.0 AS DECIMAL(4,1)) AS zero_result_rate,
       CASE WHEN with_results > 0 THEN CAST(((2000 * abandoned + with_results) // (2 * with_results)) / 10.0 AS DECIMAL(4,1)) END AS abandonment_rate
FROM a
