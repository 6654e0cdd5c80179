-- Per result domain: impressions, clicks, clicked results, CTR, mean rank and dwell.
WITH c AS (SELECT DISTINCT * FROM click_events),
g AS (
  SELECT r.domain, COUNT(DISTINCT r.result_id) AS impressions, COUNT(c.click_id) AS clicks,
         COUNT(DISTINCT c.result_id) AS clicked_results,
         AVG(c.dwell_time_ms) AS avg_dwell_ms
  FROM search_results r LEFT JOIN c ON c.result_id = r.result_id
  GROUP BY r.domain),
rk AS (SELECT domain, AVG(rank) AS avg_rank FROM search_results GROUP BY domain)
SELECT g.domain, impressions, clicks, clicked_results,
       CAST(((20000 * clicks + impressions) // (2 * impressions)) / 100.0 AS DECIMAL(7,2)) AS ctr_pct,
       rk.avg_rank, avg_dwell_ms
FROM g JOIN rk ON rk.domain IS NOT DISTINCT FROM g.domain
