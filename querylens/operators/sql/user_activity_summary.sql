-- Per user: sessions, queries, clicks, active days, first and last search.
WITH q AS (SELECT DISTINCT * FROM queries), c AS (SELECT DISTINCT * FROM click_events),
s AS (SELECT user_id, COUNT(*) AS sessions FROM sessions GROUP BY user_id),
a AS (
  SELECT q.user_id, COUNT(DISTINCT q.query_id) AS queries, COUNT(c.click_id) AS clicks,
         COUNT(DISTINCT CAST(timezone('UTC', q.submitted_at) AS DATE)) AS active_days,
         MIN(q.submitted_at) AS first_query_at, MAX(q.submitted_at) AS last_query_at
  FROM q LEFT JOIN c ON c.query_id = q.query_id GROUP BY q.user_id)
SELECT u.user_id, u.device_type, COALESCE(s.sessions, 0) AS sessions,
       COALESCE(a.queries, 0) AS queries, COALESCE(a.clicks, 0) AS clicks,
       COALESCE(a.active_days, 0) AS active_days, a.first_query_at, a.last_query_at
FROM users u LEFT JOIN s ON s.user_id = u.user_id LEFT JOIN a ON a.user_id = u.user_id
