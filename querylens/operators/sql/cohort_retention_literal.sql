-- Retention with cohort size counted inside each (cohort, week) group.
WITH u AS (SELECT user_id, CAST(date_trunc('week', CAST(timezone('UTC', first_seen_at) AS DATE)) AS DATE) AS cohort_week FROM users),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(timezone('UTC', submitted_at) AS DATE)) AS DATE) AS week FROM queries WHERE user_id IS NOT NULL),
p AS (SELECT u.user_id, u.cohort_week, a.week FROM u LEFT JOIN a ON a.user_id = u.user_id AND a.week >= u.cohort_week),
g AS (
  SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_since_cohort,
         COUNT(DISTINCT user_id) AS cohort_size,
         COUNT(DISTINCT CASE WHEN week IS NOT NULL THEN user_id END) AS retained_users
  FROM p GROUP BY 1, 2)
SELECT cohort_week, weeks_since_cohort, cohort_size, retained_users,
       CAST(((20000 * retained_users + cohort_size) // (2 * cohort_size)) / 100.0 AS DECIMAL(5,2)) AS retention_rate_pct
FROM g ORDER BY 1, 2 NULLS LAST
