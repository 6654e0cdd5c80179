-- Accounts with more than 20 queries within 60 minutes that start at any instant.
WITH q AS (SELECT DISTINCT query_id, user_id, session_id, submitted_at FROM queries),
w AS (SELECT *, COUNT(*) OVER (PARTITION BY user_id ORDER BY epoch_us(submitted_at)
                               RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS within_hour FROM q),
a AS (SELECT user_id, MAX(within_hour) AS peak_queries, COUNT(*) AS queries, COUNT(DISTINCT session_id) AS sessions
      FROM w WHERE user_id IS NOT NULL GROUP BY user_id),
n AS (SELECT COUNT(*) AS whole FROM q)
SELECT user_id, peak_queries, queries, sessions,
       CAST(((20000 * queries + whole) // (2 * whole)) / 10000.0 AS DECIMAL(5,4)) AS query_share
FROM a, n WHERE peak_queries > 20
