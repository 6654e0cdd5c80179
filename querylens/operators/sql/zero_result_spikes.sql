-- Days whose zero-result rate exceeds twice the pooled rate of the seven days before.
WITH q AS (SELECT DISTINCT * FROM queries),
d AS (SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS query_date, COUNT(*) AS total_queries,
             SUM(CASE WHEN result_count = 0 THEN 1 ELSE 0 END) AS zero_result_queries FROM q GROUP BY 1),
b AS (
  SELECT d.*, (SELECT SUM(p.total_queries) FROM d p WHERE p.query_date BETWEEN d.query_date - 7 AND d.query_date - 1) AS t,
              (SELECT SUM(p.zero_result_queries) FROM d p WHERE p.query_date BETWEEN d.query_date - 7 AND d.query_date - 1) AS z
  FROM d)
SELECT query_date, total_queries, CAST(zero_result_queries AS BIGINT) AS zero_result_queries,
       zero_result_queries / total_queries AS zero_rate, z / t AS baseline_rate
FROM b WHERE total_queries >= 20 AND t > 0 AND zero_result_queries / total_queries > 2 * (z / t)
ORDER BY query_date
