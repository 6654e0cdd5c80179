-- Sessions by the highest query position they reached.
WITH d AS (SELECT session_id, MAX(query_position) AS depth FROM queries GROUP BY session_id)
SELECT depth, COUNT(*) AS sessions FROM d GROUP BY depth ORDER BY depth
