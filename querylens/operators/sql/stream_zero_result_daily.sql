-- Live per-day query and zero-result counts; final rows equal the daily batch report.
WITH q AS (SELECT DISTINCT * FROM queries),
d AS (
  SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS query_date, COUNT(*) AS total_queries,
         SUM(CASE WHEN result_count = 0 THEN 1 ELSE 0 END) AS zero_result_queries
  FROM q GROUP BY 1)
SELECT query_date, total_queries, CAST(zero_result_queries AS BIGINT) AS zero_result_queries,
       CAST(((20000 * zero_result_queries + total_queries) // (2 * total_queries)) / 100.0 AS DECIMAL(5,2)) AS zero_result_rate_pct
FROM d ORDER BY query_date DESC
