-- Impressions, clicks and click-through percentage per position.
WITH c AS (SELECT DISTINCT * FROM click_events),
g AS (
  SELECT r.rank AS position, COUNT(DISTINCT r.result_id) AS shown, COUNT(c.click_id) AS clicks
  FROM search_results r LEFT JOIN c ON c.result_id = r.result_id GROUP BY r.rank)
SELECT position, shown, clicks,
       CAST(((2000 * clicks + shown) // (2 * shown)) / 10.0 AS DECIMAL(6,1)) AS ctr_pct
FROM g ORDER BY position
