-- The ten statements with the largest total run time.
WITH g AS (SELECT statement, COUNT(*) AS calls, SUM(exec_ms) AS total, SUM(rows) AS rows FROM statement_log GROUP BY statement)
SELECT LEFT(statement, 80) AS query_snippet, calls, round(total / calls, 2) AS avg_ms, round(total, 0) AS total_ms, rows
FROM g ORDER BY total DESC, statement LIMIT 10
