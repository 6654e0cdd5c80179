-- Every date of 2024-01-01..2024-03-31 for every category, with zero counts where empty.
WITH q AS (SELECT DISTINCT * FROM queries WHERE query_category IS NOT NULL),
c AS (SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS query_date, query_category, COUNT(*) AS queries,
             SUM(CASE WHEN result_count = 0 THEN 1 ELSE 0 END) AS zero FROM q GROUP BY 1, 2),
spine AS (SELECT CAST(d AS DATE) AS query_date, cat AS query_category
          FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d),
               (VALUES ('informational'), ('navigational'), ('transactional')) v(cat))
SELECT s.query_date, s.query_category, COALESCE(c.queries, 0) AS queries,
       CAST(COALESCE(c.zero, 0) AS BIGINT) AS zero_result_queries,
       CASE WHEN COALESCE(c.queries, 0) > 0 THEN c.zero / c.queries END AS zero_rate
FROM spine s LEFT JOIN c ON c.query_date = s.query_date AND c.query_category = s.query_category
ORDER BY 1, 2
