-- Activity sessions per user split at gaps over 30 minutes.
WITH q AS (SELECT DISTINCT query_id, user_id, submitted_at FROM queries WHERE user_id IS NOT NULL),
o AS (SELECT *, LAG(submitted_at) OVER (PARTITION BY user_id ORDER BY submitted_at, query_id) AS prev FROM q),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR epoch_us(submitted_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY submitted_at, query_id ROWS UNBOUNDED PRECEDING) AS sn FROM o)
SELECT user_id, MIN(query_id) AS session_key, MIN(submitted_at) AS started_at, MAX(submitted_at) AS ended_at,
       COUNT(*) AS query_count
FROM s GROUP BY user_id, sn
