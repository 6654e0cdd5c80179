-- Clicks per dwell bucket with their share of all clicks.
WITH c AS (SELECT DISTINCT * FROM click_events),
b AS (
  SELECT CASE WHEN dwell_time_ms IS NULL THEN 0 WHEN dwell_time_ms < 5000 THEN 1
              WHEN dwell_time_ms < 30000 THEN 2 WHEN dwell_time_ms < 120000 THEN 3
              WHEN dwell_time_ms < 600000 THEN 4 ELSE 5 END AS o, COUNT(*) AS click_count
  FROM c GROUP BY 1),
t AS (SELECT o, click_count, SUM(click_count) OVER () AS total FROM b)
SELECT CASE o WHEN 0 THEN 'no_return' WHEN 1 THEN '<5s (bounce)' WHEN 2 THEN '5–30s'
              WHEN 3 THEN '30s–2min' WHEN 4 THEN '2–10min' ELSE '>10min (deep read)' END AS dwell_bucket,
       click_count,
       CAST(((20000 * click_count + total) // (2 * total)) / 100.0 AS DECIMAL(5,2)) AS pct_of_clicks
FROM t ORDER BY o
