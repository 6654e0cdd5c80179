-- Per-day summary of the staged log merged into the prior daily summary mart by date.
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
ds AS (
  SELECT query_date AS summary_date, COUNT(*) AS total_queries, COUNT(DISTINCT user_id) AS unique_users,
         COUNT(DISTINCT session_id) AS unique_sessions,
         SUM(CASE WHEN is_zero_result THEN 1 ELSE 0 END) AS zero_result_queries,
         SUM(CASE WHEN is_abandoned THEN 1 ELSE 0 END) AS abandoned_queries,
         SUM(click_count) AS total_clicks, SUM(CASE WHEN click_count > 0 THEN 1 ELSE 0 END) AS clicked,
         SUM(CASE WHEN is_reformulation THEN 1 ELSE 0 END) AS reformulation_queries,
         SUM(response_time_ms) AS rt_sum, COUNT(response_time_ms) AS rt_n,
         quantile_cont(response_time_ms, 0.95) AS p95
  FROM stg GROUP BY query_date),
computed AS (
  SELECT summary_date, total_queries, unique_users, unique_sessions,
         CAST(zero_result_queries AS BIGINT) AS zero_result_queries,
         CAST(((2 * 10000 * zero_result_queries + total_queries) // (2 * total_queries)) / 10000.0 AS DECIMAL(5,4)) AS zero_result_rate,
         CAST(abandoned_queries AS BIGINT) AS abandoned_queries,
         CAST(((2 * 10000 * abandoned_queries + total_queries) // (2 * total_queries)) / 10000.0 AS DECIMAL(5,4)) AS abandonment_rate,
         CAST(total_clicks AS BIGINT) AS total_clicks,
         CAST(((2 * 10000 * clicked + total_queries) // (2 * total_queries)) / 10000.0 AS DECIMAL(5,4)) AS overall_ctr,
         CASE WHEN rt_n > 0 THEN CAST(((200 * rt_sum + rt_n) // (2 * rt_n)) / 100.0 AS DECIMAL(8,2)) END AS avg_response_time_ms,
         CAST(round(p95, 2) AS DECIMAL(8,2)) AS p95_response_time_ms,
         CAST(reformulation_queries AS BIGINT) AS reformulation_queries,
         CAST(((2 * 10000 * reformulation_queries + total_queries) // (2 * total_queries)) / 10000.0 AS DECIMAL(5,4)) AS reformulation_rate
  FROM ds),
prior AS (
  SELECT summary_date, CAST(total_queries AS BIGINT) AS total_queries, CAST(unique_users AS BIGINT) AS unique_users,
         CAST(unique_sessions AS BIGINT) AS unique_sessions, CAST(zero_result_queries AS BIGINT) AS zero_result_queries,
         zero_result_rate, CAST(abandoned_queries AS BIGINT) AS abandoned_queries, abandonment_rate,
         CAST(total_clicks AS BIGINT) AS total_clicks, overall_ctr, avg_response_time_ms, p95_response_time_ms,
         CAST(reformulation_queries AS BIGINT) AS reformulation_queries, reformulation_rate
  FROM summary_prior)
SELECT * FROM computed
UNION ALL SELECT * FROM prior WHERE summary_date NOT IN (SELECT summary_date FROM computed)
