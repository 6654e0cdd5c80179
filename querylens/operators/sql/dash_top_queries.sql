-- The ten most searched (text, category) pairs with clicks per hundred searches.
WITH q AS (SELECT DISTINCT * FROM queries), c AS (SELECT DISTINCT * FROM click_events),
g AS (
  SELECT q.query_text_normalized, q.query_category, COUNT(DISTINCT q.query_id) AS searches,
         COUNT(c.click_id) AS clicks
  FROM q LEFT JOIN c ON c.query_id = q.query_id GROUP BY 1, 2)
SELECT query_text_normalized, searches,
       CAST(((2000 * clicks + searches) // (2 * searches)) / 10.0 AS DECIMAL(7,1)) AS ctr_pct, query_category
FROM g ORDER BY searches DESC, query_text_normalized NULLS LAST, query_category NULLS LAST LIMIT 10
