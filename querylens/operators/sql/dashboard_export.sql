-- Data rows of each of the seven dashboard files.
WITH q AS (SELECT DISTINCT * FROM queries), c AS (SELECT DISTINCT * FROM click_events)
SELECT 'data_top_queries' AS file, LEAST(10, (SELECT COUNT(*) FROM (SELECT DISTINCT query_text_normalized, query_category FROM q))) AS row_count
UNION ALL SELECT 'data_daily', (SELECT COUNT(DISTINCT CAST(timezone('UTC', submitted_at) AS DATE)) FROM q WHERE submitted_at >= TIMESTAMPTZ '2024-03-02 12:00:00+00')
UNION ALL SELECT 'data_position_bias', (SELECT COUNT(DISTINCT rank) FROM search_results)
UNION ALL SELECT 'data_dwell', (SELECT COUNT(DISTINCT CASE WHEN dwell_time_ms IS NULL THEN 0 WHEN dwell_time_ms < 5000 THEN 1 WHEN dwell_time_ms < 30000 THEN 2 WHEN dwell_time_ms < 120000 THEN 3 WHEN dwell_time_ms < 600000 THEN 4 ELSE 5 END) FROM c)
UNION ALL SELECT 'data_depth', (SELECT COUNT(DISTINCT d) FROM (SELECT MAX(query_position) AS d FROM q GROUP BY session_id))
UNION ALL SELECT 'data_devices', (SELECT COUNT(*) FROM (SELECT DISTINCT u.device_type FROM q JOIN users u ON u.user_id = q.user_id))
UNION ALL SELECT 'data_kpis', 1
