-- Each week's twenty most frequent zero-result texts.
WITH q AS (SELECT DISTINCT * FROM queries),
c AS (
  SELECT CAST(date_trunc('week', CAST(timezone('UTC', submitted_at) AS DATE)) AS DATE) AS week_start,
         query_text_normalized, COUNT(*) AS zero_result_queries
  FROM q WHERE result_count = 0 AND query_text_normalized IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY week_start
                                   ORDER BY zero_result_queries DESC, query_text_normalized) AS position FROM c)
SELECT week_start, query_text_normalized, zero_result_queries, CAST(position AS INTEGER) AS position
FROM r WHERE position <= 20 ORDER BY week_start, position
