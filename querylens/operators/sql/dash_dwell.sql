-- Clicks per dwell bucket with plain labels.
WITH c AS (SELECT DISTINCT * FROM click_events),
b AS (
  SELECT CASE WHEN dwell_time_ms IS NULL THEN 0 WHEN dwell_time_ms < 5000 THEN 1
              WHEN dwell_time_ms < 30000 THEN 2 WHEN dwell_time_ms < 120000 THEN 3
              WHEN dwell_time_ms < 600000 THEN 4 ELSE 5 END AS o, COUNT(*) AS clicks
  FROM c GROUP BY 1)
SELECT CASE o WHEN 0 THEN 'No return' WHEN 1 THEN 'Under 5s' WHEN 2 THEN '5-30s'
              WHEN 3 THEN '30s-2min' WHEN 4 THEN '2-10min' ELSE 'Over 10min' END AS bucket, clicks
FROM b ORDER BY o
