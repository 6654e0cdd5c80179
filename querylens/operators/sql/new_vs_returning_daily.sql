-- Per day: active, first-time and returning searchers and the newcomers' queries.
WITH q AS (SELECT DISTINCT query_id, user_id, CAST(timezone('UTC', submitted_at) AS DATE) AS d
           FROM queries WHERE user_id IS NOT NULL),
f AS (SELECT user_id, MIN(d) AS first_d FROM q GROUP BY user_id)
SELECT q.d AS query_date, COUNT(DISTINCT q.user_id) AS active_users,
       COUNT(DISTINCT CASE WHEN q.d = f.first_d THEN q.user_id END) AS new_users,
       COUNT(DISTINCT q.user_id) - COUNT(DISTINCT CASE WHEN q.d = f.first_d THEN q.user_id END) AS returning_users,
       COUNT(CASE WHEN q.d = f.first_d THEN 1 END) AS queries_by_new
FROM q JOIN f ON f.user_id = q.user_id
GROUP BY q.d ORDER BY q.d
