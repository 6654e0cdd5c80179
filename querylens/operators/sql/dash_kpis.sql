-- Headline row over query-to-click join rows.
WITH q AS (SELECT DISTINCT * FROM queries), c AS (SELECT DISTINCT * FROM click_events),
j AS (SELECT q.query_id, q.result_count, c.click_id FROM q LEFT JOIN c ON c.query_id = q.query_id),
a AS (
  SELECT COUNT(*) AS rows_, COUNT(DISTINCT click_id) AS clicks, COUNT(DISTINCT query_id) AS queries,
         SUM(CASE WHEN result_count = 0 THEN 1 ELSE 0 END) AS zero_rows,
         SUM(CASE WHEN result_count > 0 AND click_id IS NULL THEN 1 ELSE 0 END) AS abandoned,
         SUM(CASE WHEN result_count > 0 THEN 1 ELSE 0 END) AS with_results
  FROM j)
SELECT rows_ AS total_queries,
       CAST(((2000 * clicks + queries) // (2 * queries)) / 10.0 AS DECIMAL(7,1)) AS overall_ctr,
       CAST(((2000 * zero_rows + rows_) // (2 * rows_)) / 10.0 AS DECIMAL(4,1)) AS zero_result_rate,
       CASE WHEN with_results > 0 THEN CAST(((2000 * abandoned + with_results) // (2 * with_results)) / 10.0 AS DECIMAL(4,1)) END AS abandonment_rate
FROM a
