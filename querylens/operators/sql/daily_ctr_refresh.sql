-- Per day and text, over queries with results: total, clicked and click-through.
WITH q AS (SELECT DISTINCT * FROM queries), cq AS (SELECT DISTINCT query_id FROM click_events),
g AS (
  SELECT CAST(timezone('UTC', q.submitted_at) AS DATE) AS query_date, q.query_text_normalized,
         COUNT(*) AS total_queries, COUNT(cq.query_id) AS clicked_queries
  FROM q LEFT JOIN cq ON cq.query_id = q.query_id WHERE q.result_count > 0 GROUP BY 1, 2)
SELECT query_date, query_text_normalized, total_queries, clicked_queries,
       CAST(((20000 * clicked_queries + total_queries) // (2 * total_queries)) / 10000.0 AS DECIMAL(5,4)) AS ctr
FROM g
