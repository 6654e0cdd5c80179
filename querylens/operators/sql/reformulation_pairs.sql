-- Counts of each (parent text, child text) rewrite.
WITH q AS (SELECT DISTINCT * FROM queries)
SELECT p.query_text_normalized AS parent_text, c.query_text_normalized AS child_text,
       COUNT(*) AS pair_count, COUNT(DISTINCT c.session_id) AS sessions,
       CAST(SUM(CASE WHEN c.result_count = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_result_children
FROM q c JOIN q p ON p.query_id = c.parent_query_id
GROUP BY 1, 2
