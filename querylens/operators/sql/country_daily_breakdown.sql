-- Per day and user country: searches, distinct users and share clicked.
WITH q AS (SELECT DISTINCT * FROM queries), cq AS (SELECT DISTINCT query_id FROM click_events),
g AS (
  SELECT CAST(timezone('UTC', q.submitted_at) AS DATE) AS query_date,
         COALESCE(u.country_code, 'unknown') AS country_code, COUNT(*) AS queries,
         COUNT(DISTINCT q.user_id) AS users, COUNT(cq.query_id) AS clicked
  FROM q JOIN users u ON u.user_id = q.user_id LEFT JOIN cq ON cq.query_id = q.query_id
  GROUP BY 1, 2)
SELECT query_date, country_code, queries, users,
       CAST(((20000 * clicked + queries) // (2 * queries)) / 10000.0 AS DECIMAL(5,4)) AS clicked_share
FROM g ORDER BY query_date, country_code
