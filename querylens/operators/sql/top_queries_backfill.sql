-- Top 1000 texts of every window [D - 7, D], D from 2024-01-08 to 2024-03-31, merged into the prior mart.
WITH q AS (SELECT DISTINCT * FROM queries), c AS (SELECT DISTINCT * FROM click_events),
cr AS (SELECT query_id, COUNT(*) AS click_count, AVG(dwell_time_ms) AS avg_dwell_ms, MAX(dwell_time_ms) AS max_dwell_ms FROM c GROUP BY query_id),
stg AS (
  SELECT q.query_id, q.session_id, q.user_id, q.query_text_normalized, q.submitted_at,
         CAST(timezone('UTC', q.submitted_at) AS DATE) AS query_date,
         CAST(date_trunc('week', CAST(timezone('UTC', q.submitted_at) AS DATE)) AS DATE) AS query_week,
         CAST(date_trunc('month', CAST(timezone('UTC', q.submitted_at) AS DATE)) AS DATE) AS query_month,
         q.result_count, q.response_time_ms, q.is_reformulation, q.query_category, q.query_position,
         u.country_code, u.device_type, u.user_type, s.platform, s.session_source,
         CAST(COALESCE(cr.click_count, 0) AS BIGINT) AS click_count, cr.avg_dwell_ms, cr.max_dwell_ms,
         COALESCE(q.result_count = 0, FALSE) AS is_zero_result,
         COALESCE(q.result_count > 0 AND COALESCE(cr.click_count, 0) = 0, FALSE) AS is_abandoned
  FROM q JOIN sessions s ON s.session_id = q.session_id JOIN users u ON u.user_id = q.user_id
  LEFT JOIN cr ON cr.query_id = q.query_id),
win AS (SELECT CAST(d AS DATE) AS window_end, CAST(d AS DATE) - 7 AS window_start FROM range(DATE '2024-01-08', DATE '2024-04-01', INTERVAL 1 DAY) r(d)),
t AS (
  SELECT s.query_text_normalized, w.window_start, w.window_end,
         COUNT(*) AS search_volume, COUNT(DISTINCT s.user_id) AS unique_users,
         SUM(CASE WHEN s.click_count > 0 THEN 1 ELSE 0 END) AS clicked,
         CAST(SUM(CAST(s.avg_dwell_ms AS DECIMAL(38,12))) * 1000000000000 AS HUGEINT) AS dwell_sum, COUNT(s.avg_dwell_ms) AS dwell_n,
         CAST(SUM(CASE WHEN s.is_zero_result THEN 1 ELSE 0 END) AS BIGINT) AS zero_result_count,
         RANK() OVER (PARTITION BY w.window_start ORDER BY COUNT(*) DESC) AS rank,
         ROW_NUMBER() OVER (PARTITION BY w.window_start ORDER BY COUNT(*) DESC, s.query_text_normalized NULLS LAST) AS pos
  FROM stg s JOIN win w ON s.query_date BETWEEN w.window_start AND w.window_end
  GROUP BY s.query_text_normalized, w.window_start, w.window_end),
new AS (
  SELECT query_text_normalized, window_start, window_end, search_volume, unique_users,
         CAST(((20000 * clicked + search_volume) // (2 * search_volume)) / 10000.0 AS DECIMAL(5,4)) AS ctr,
         CASE WHEN dwell_n > 0 THEN CAST(sign(dwell_sum) * ((200 * abs(dwell_sum) + dwell_n * 1000000000000) // (2 * dwell_n * 1000000000000)) / 100.0 AS DECIMAL(10,2)) END AS avg_dwell_ms,
         zero_result_count, CAST(rank AS INTEGER) AS rank
  FROM t WHERE pos <= 1000),
prior AS (SELECT DISTINCT query_text_normalized, window_start, window_end, CAST(search_volume AS BIGINT) AS search_volume,
          CAST(unique_users AS BIGINT) AS unique_users, ctr, avg_dwell_ms, CAST(zero_result_count AS BIGINT) AS zero_result_count, rank FROM top_queries_prior)
SELECT n.query_text_normalized, n.window_start, COALESCE(p.window_end, n.window_end) AS window_end, n.search_volume, n.unique_users,
       n.ctr, n.avg_dwell_ms, n.zero_result_count, n.rank
FROM new n LEFT JOIN prior p ON p.query_text_normalized IS NOT DISTINCT FROM n.query_text_normalized AND p.window_start = n.window_start
UNION ALL
SELECT p.* FROM prior p WHERE NOT EXISTS (SELECT 1 FROM new n WHERE p.query_text_normalized IS NOT DISTINCT FROM n.query_text_normalized AND p.window_start = n.window_start)
