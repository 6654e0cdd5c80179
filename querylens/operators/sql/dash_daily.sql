-- Daily volume and zero-result percentage over the 30 days before 2024-04-01 12:00 UTC.
WITH q AS (SELECT DISTINCT * FROM queries),
d AS (
  SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, COUNT(*) AS queries,
         SUM(CASE WHEN result_count = 0 THEN 1 ELSE 0 END) AS zero
  FROM q WHERE submitted_at >= TIMESTAMPTZ '2024-03-02 12:00:00+00' GROUP BY 1)
SELECT day, queries, CAST(((2000 * zero + queries) // (2 * queries)) / 10.0 AS DECIMAL(4,1)) AS zero_pct
FROM d ORDER BY day
