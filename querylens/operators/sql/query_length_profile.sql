-- Volume, zero-result and click-through percentages by query length in words.
WITH q AS (SELECT DISTINCT * FROM queries),
cq AS (SELECT DISTINCT query_id FROM click_events),
w AS (
  SELECT q.query_id, q.result_count,
         CASE WHEN q.query_text_normalized IS NULL THEN NULL
              ELSE len(regexp_extract_all(q.query_text_normalized, '[^\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) END AS words,
         cq.query_id IS NOT NULL AS clicked
  FROM q LEFT JOIN cq ON cq.query_id = q.query_id),
g AS (
  SELECT CAST(words AS INTEGER) AS words, COUNT(*) AS queries,
         SUM(CASE WHEN result_count = 0 THEN 1 ELSE 0 END) AS zero_result_queries,
         SUM(CASE WHEN clicked THEN 1 ELSE 0 END) AS clicked
  FROM w GROUP BY 1)
SELECT words, queries, CAST(zero_result_queries AS BIGINT) AS zero_result_queries,
       CAST(((20000 * zero_result_queries + queries) // (2 * queries)) / 100.0 AS DECIMAL(5,2)) AS zero_pct,
       CAST(((20000 * clicked + queries) // (2 * queries)) / 100.0 AS DECIMAL(5,2)) AS clicked_pct
FROM g ORDER BY words NULLS LAST
