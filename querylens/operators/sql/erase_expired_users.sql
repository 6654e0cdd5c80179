-- Rows of each log table before and after anonymous users without recent sessions are erased.
WITH u AS (SELECT user_id FROM users WHERE user_type = 'anonymous' AND user_id NOT IN
             (SELECT user_id FROM sessions WHERE user_id IS NOT NULL AND started_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00')),
s AS (SELECT session_id FROM sessions WHERE user_id IN (FROM u)),
q AS (SELECT query_id FROM queries WHERE user_id IN (FROM u) OR session_id IN (FROM s)),
n AS (
  SELECT 'users' AS tbl, COUNT(*) AS n, COUNT(*) FILTER (user_id IN (FROM u)) AS gone FROM users
  UNION ALL SELECT 'sessions', COUNT(*), COUNT(*) FILTER (user_id IN (FROM u)) FROM sessions
  UNION ALL SELECT 'queries', COUNT(*), COUNT(*) FILTER (query_id IN (FROM q)) FROM queries
  UNION ALL SELECT 'search_results', COUNT(*), COUNT(*) FILTER (query_id IN (FROM q)) FROM search_results
  UNION ALL SELECT 'click_events', COUNT(*), COUNT(*) FILTER (user_id IN (FROM u) OR query_id IN (FROM q)) FROM click_events)
SELECT tbl, n AS rows_before, gone AS rows_erased, n - gone AS rows_kept FROM n
