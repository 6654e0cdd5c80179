-- Tests of every day of the query log, and whether the day may be published.
WITH q AS (SELECT DISTINCT * FROM queries),
d AS (SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS query_date, COUNT(*) AS queries,
             COUNT(*) FILTER (query_text IS NULL) AS missing_text,
             COUNT(*) FILTER (result_count IS NULL OR result_count < 0) AS bad_results,
             COUNT(*) FILTER (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users)) AS unknown_user,
             COUNT(*) FILTER (result_count = 0) AS zero
      FROM q GROUP BY 1),
b AS (SELECT d.*, (SELECT SUM(p.queries) FROM d p WHERE p.query_date BETWEEN d.query_date - 7 AND d.query_date - 1) AS t,
                  (SELECT SUM(p.zero) FROM d p WHERE p.query_date BETWEEN d.query_date - 7 AND d.query_date - 1) AS z FROM d),
s AS (SELECT *, COALESCE(queries >= 20 AND t > 0 AND zero / queries > 2 * (z / t), false) AS spike FROM b)
SELECT query_date, queries, missing_text, bad_results, unknown_user, spike,
       CASE WHEN 100 * greatest(missing_text, bad_results) > queries THEN 'fail'
            WHEN 100 * unknown_user > queries OR spike THEN 'warn' ELSE 'pass' END AS status
FROM s
