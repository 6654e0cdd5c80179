-- Per date: the day's searches and trailing seven-day searches and zero-result counts.
WITH q AS (SELECT DISTINCT * FROM queries),
d AS (SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS query_date, COUNT(*) AS queries,
             SUM(CASE WHEN result_count = 0 THEN 1 ELSE 0 END) AS zero FROM q GROUP BY 1)
SELECT d.query_date, d.queries,
       (SELECT SUM(p.queries) FROM d p WHERE p.query_date BETWEEN d.query_date - 6 AND d.query_date) AS queries_7d,
       CAST((SELECT SUM(p.zero) FROM d p WHERE p.query_date BETWEEN d.query_date - 6 AND d.query_date) AS BIGINT) AS zero_result_7d,
       (SELECT SUM(p.zero) FROM d p WHERE p.query_date BETWEEN d.query_date - 6 AND d.query_date)
         / (SELECT SUM(p.queries) FROM d p WHERE p.query_date BETWEEN d.query_date - 6 AND d.query_date) AS zero_rate_7d
FROM d ORDER BY d.query_date
