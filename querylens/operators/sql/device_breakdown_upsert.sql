-- Per day, device and platform: volume, click share and zero-result rate.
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
g AS (
  SELECT query_date AS summary_date, COALESCE(device_type, 'unknown') AS device_type, COALESCE(platform, 'unknown') AS platform,
         COUNT(*) AS query_count, SUM(CASE WHEN click_count > 0 THEN 1 ELSE 0 END) AS clicked,
         SUM(CASE WHEN is_zero_result THEN 1 ELSE 0 END) AS zero
  FROM stg GROUP BY 1, 2, 3)
SELECT summary_date, device_type, platform, query_count,
       CAST(((20000 * clicked + query_count) // (2 * query_count)) / 10000.0 AS DECIMAL(5,4)) AS ctr,
       CAST(((20000 * zero + query_count) // (2 * query_count)) / 10000.0 AS DECIMAL(5,4)) AS zero_result_rate
FROM g
