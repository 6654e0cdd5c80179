-- Click-through by normalized text over queries with results, texts seen at least twice.
WITH q AS (SELECT DISTINCT * FROM queries), c AS (SELECT DISTINCT * FROM click_events),
j AS (
  SELECT q.query_text_normalized, COUNT(DISTINCT q.query_id) AS total_queries,
         COUNT(DISTINCT c.query_id) AS queries_with_clicks
  FROM q LEFT JOIN c ON c.query_id = q.query_id
  WHERE q.result_count > 0
  GROUP BY q.query_text_normalized
  HAVING COUNT(DISTINCT q.query_id) >= 2)
SELECT query_text_normalized, total_queries, queries_with_clicks,
       CAST(((20000 * queries_with_clicks + total_queries) // (2 * total_queries)) / 100.0 AS DECIMAL(5,2)) AS ctr_percent
FROM j ORDER BY total_queries DESC, ctr_percent DESC
