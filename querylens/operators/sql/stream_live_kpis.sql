-- Headline counts over distinct queries and their distinct clicks.
WITH q AS (SELECT DISTINCT * FROM queries), c AS (SELECT DISTINCT * FROM click_events),
pq AS (SELECT q.query_id, q.result_count, COUNT(c.click_id) AS n FROM q LEFT JOIN c ON c.query_id = q.query_id GROUP BY 1, 2)
SELECT COUNT(*) AS total_queries, CAST(SUM(n) AS BIGINT) AS total_clicks,
       COUNT(*) FILTER (WHERE n > 0) AS clicked_queries,
       COUNT(*) FILTER (WHERE result_count = 0) AS zero_result_queries,
       COUNT(*) FILTER (WHERE result_count > 0 AND n = 0) AS abandoned_queries
FROM pq
