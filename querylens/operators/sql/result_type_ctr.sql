-- Click-through per (rank, result type).
WITH c AS (SELECT DISTINCT * FROM click_events),
g AS (
  SELECT r.rank, r.result_type, COUNT(DISTINCT r.result_id) AS shown, COUNT(c.click_id) AS clicks
  FROM search_results r LEFT JOIN c ON c.result_id = r.result_id
  GROUP BY r.rank, r.result_type)
SELECT rank, result_type, shown, clicks,
       CAST(((20000 * clicks + shown) // (2 * shown)) / 100.0 AS DECIMAL(7,2)) AS ctr_pct
FROM g ORDER BY rank, result_type NULLS LAST
