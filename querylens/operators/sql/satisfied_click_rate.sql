-- Per query category: share of clicks that kept the user at least 30 seconds.
WITH q AS (SELECT DISTINCT * FROM queries), c AS (SELECT DISTINCT * FROM click_events),
g AS (
  SELECT q.query_category, COUNT(*) AS clicks,
         SUM(CASE WHEN c.dwell_time_ms >= 30000 THEN 1 ELSE 0 END) AS satisfied_clicks,
         SUM(CASE WHEN c.dwell_time_ms < 5000 THEN 1 ELSE 0 END) AS bounce_clicks,
         SUM(CASE WHEN c.dwell_time_ms IS NULL THEN 1 ELSE 0 END) AS no_return_clicks
  FROM c JOIN q ON q.query_id = c.query_id GROUP BY q.query_category)
SELECT query_category, clicks, CAST(satisfied_clicks AS BIGINT) AS satisfied_clicks,
       CAST(bounce_clicks AS BIGINT) AS bounce_clicks, CAST(no_return_clicks AS BIGINT) AS no_return_clicks,
       CAST(((20000 * satisfied_clicks + clicks) // (2 * clicks)) / 10000.0 AS DECIMAL(5,4)) AS satisfied_share
FROM g
