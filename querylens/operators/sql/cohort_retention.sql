-- Share of each Monday cohort of first-seen users active in each later week.
WITH u AS (SELECT user_id, CAST(date_trunc('week', CAST(timezone('UTC', first_seen_at) AS DATE)) AS DATE) AS cohort_week FROM users),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(timezone('UTC', submitted_at) AS DATE)) AS DATE) AS week FROM queries WHERE user_id IS NOT NULL),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM u GROUP BY cohort_week),
ret AS (
  SELECT u.cohort_week, CAST((a.week - u.cohort_week) / 7 AS INTEGER) AS weeks_since_cohort, COUNT(*) AS retained_users
  FROM u JOIN a ON a.user_id = u.user_id AND a.week >= u.cohort_week GROUP BY 1, 2),
rows_ AS (
  SELECT * FROM ret
  UNION ALL
  SELECT cohort_week, NULL, 0 FROM sizes WHERE cohort_week NOT IN (SELECT cohort_week FROM ret))
SELECT r.cohort_week, r.weeks_since_cohort, s.cohort_size, CAST(r.retained_users AS BIGINT) AS retained_users,
       CAST(((20000 * r.retained_users + s.cohort_size) // (2 * s.cohort_size)) / 100.0 AS DECIMAL(5,2)) AS retention_rate_pct
FROM rows_ r JOIN sizes s ON s.cohort_week = r.cohort_week
ORDER BY 1, 2 NULLS LAST
