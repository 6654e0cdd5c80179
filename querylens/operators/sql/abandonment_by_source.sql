-- Per traffic source and platform: sessions, searching sessions and their abandonment.
WITH q AS (SELECT DISTINCT * FROM queries), c AS (SELECT DISTINCT * FROM click_events),
st AS (
  SELECT s.session_id, COALESCE(s.session_source, 'unknown') AS session_source,
         COALESCE(s.platform, 'unknown') AS platform,
         COUNT(DISTINCT q.query_id) AS query_count, COUNT(DISTINCT c.click_id) AS click_count
  FROM sessions s LEFT JOIN q ON q.session_id = s.session_id LEFT JOIN c ON c.query_id = q.query_id
  GROUP BY 1, 2, 3),
g AS (
  SELECT session_source, platform, COUNT(*) AS sessions,
         COUNT(*) FILTER (WHERE query_count > 0) AS searching_sessions,
         COUNT(*) FILTER (WHERE query_count > 0 AND click_count = 0) AS abandoned_sessions,
         SUM(query_count) AS queries
  FROM st GROUP BY 1, 2)
SELECT session_source, platform, sessions, searching_sessions, abandoned_sessions,
       CASE WHEN searching_sessions > 0 THEN CAST(((20000 * abandoned_sessions + searching_sessions) // (2 * searching_sessions)) / 100.0 AS DECIMAL(5,2)) END AS abandonment_pct,
       CASE WHEN searching_sessions > 0 THEN CAST(((200 * queries + searching_sessions) // (2 * searching_sessions)) / 100.0 AS DECIMAL(12,2)) END AS queries_per_searching_session
FROM g ORDER BY 1, 2
