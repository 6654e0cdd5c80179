-- Click-through and mean dwell in seconds per result rank.
WITH c AS (SELECT DISTINCT * FROM click_events),
g AS (
  SELECT r.rank AS result_position, COUNT(DISTINCT r.result_id) AS times_shown,
         COUNT(c.click_id) AS total_clicks, SUM(c.dwell_time_ms) AS dwell_sum,
         COUNT(c.dwell_time_ms) AS dwell_n
  FROM search_results r LEFT JOIN c ON c.result_id = r.result_id
  GROUP BY r.rank)
SELECT result_position, times_shown, total_clicks,
       CAST(((20000 * total_clicks + times_shown) // (2 * times_shown)) / 100.0 AS DECIMAL(7,2)) AS ctr_pct,
       CASE WHEN dwell_n > 0 THEN CAST(sign(dwell_sum) * ((20 * abs(dwell_sum) + dwell_n * 1000) // (2 * dwell_n * 1000)) / 10.0 AS DECIMAL(10,1)) END AS avg_dwell_secs
FROM g ORDER BY result_position
