-- Rows read and rows stored (exact repeats once) per raw table.
SELECT 'users' AS tbl, (SELECT COUNT(*) FROM users) AS rows_read, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM users)) AS rows_loaded
UNION ALL SELECT 'sessions', (SELECT COUNT(*) FROM sessions), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sessions))
UNION ALL SELECT 'queries', (SELECT COUNT(*) FROM queries), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM queries))
UNION ALL SELECT 'search_results', (SELECT COUNT(*) FROM search_results), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM search_results))
UNION ALL SELECT 'click_events', (SELECT COUNT(*) FROM click_events), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM click_events))
