-- Per UTC hour: distinct queries, zero-result queries and mean latency.
WITH q AS (SELECT DISTINCT * FROM queries)
SELECT CAST(date_trunc('hour', timezone('UTC', submitted_at)) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('hour', timezone('UTC', submitted_at)) AS TIMESTAMP) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS queries, CAST(SUM(CASE WHEN result_count = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_result_queries,
       AVG(response_time_ms) AS avg_response_time_ms
FROM q GROUP BY 1, 2 ORDER BY 1
