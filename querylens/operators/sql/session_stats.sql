-- Per session: queries, clicks, deepest position, first and last query time.
WITH q AS (SELECT DISTINCT * FROM queries), c AS (SELECT DISTINCT * FROM click_events)
SELECT s.session_id, COUNT(DISTINCT q.query_id) AS query_count,
       COUNT(DISTINCT c.click_id) AS click_count, MAX(q.query_position) AS max_depth,
       MIN(q.submitted_at) AS first_query_at, MAX(q.submitted_at) AS last_query_at
FROM sessions s
LEFT JOIN q ON q.session_id = s.session_id
LEFT JOIN c ON c.query_id = q.query_id
GROUP BY s.session_id
