-- Sessions grouped by query count with abandonment and mean duration.
WITH q AS (SELECT DISTINCT * FROM queries), c AS (SELECT DISTINCT * FROM click_events),
st AS (
  SELECT s.session_id, COUNT(DISTINCT q.query_id) AS query_count,
         COUNT(DISTINCT c.click_id) AS click_count,
         MIN(q.submitted_at) AS first_query_at, MAX(q.submitted_at) AS last_query_at
  FROM sessions s
  LEFT JOIN q ON q.session_id = s.session_id
  LEFT JOIN c ON c.query_id = q.query_id
  GROUP BY s.session_id),
g AS (
  SELECT query_count AS queries_in_session, COUNT(*) AS session_count,
         SUM(CASE WHEN click_count = 0 THEN 1 END) AS abandoned_sessions,
         SUM(epoch_us(last_query_at) - epoch_us(first_query_at)) AS dur_sum,
         COUNT(epoch_us(last_query_at) - epoch_us(first_query_at)) AS dur_n
  FROM st GROUP BY query_count)
SELECT queries_in_session, session_count, CAST(abandoned_sessions AS BIGINT) AS abandoned_sessions,
       CAST(((20000 * abandoned_sessions + session_count) // (2 * session_count)) / 100.0 AS DECIMAL(5,2)) AS abandonment_rate_pct,
       CASE WHEN dur_n > 0 THEN CAST(((200 * CAST(dur_sum AS HUGEINT) + dur_n * 1000000) // (2 * dur_n * 1000000)) / 100.0 AS DECIMAL(14,2)) END AS avg_session_duration_secs
FROM g ORDER BY queries_in_session
