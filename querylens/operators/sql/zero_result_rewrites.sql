-- Texts that found nothing and the text of their nearest clicked refinement.
WITH RECURSIVE q AS (SELECT DISTINCT query_id, parent_query_id AS parent, query_text_normalized AS text,
                            submitted_at, user_id, result_count FROM queries),
z AS (SELECT * FROM q WHERE result_count = 0 AND text IS NOT NULL),
walk AS (
  SELECT query_id AS zero_id, query_id AS node, [query_id] AS path FROM z
  UNION ALL
  SELECT zero_id, q.query_id, list_append(path, q.query_id) FROM walk JOIN q ON q.parent = walk.node
  WHERE NOT list_contains(path, q.query_id)),
found AS (
  SELECT z.query_id, z.text AS zero_text, z.user_id, q.text AS rewrite_text,
         ROW_NUMBER() OVER (PARTITION BY z.query_id ORDER BY LEN(path), q.submitted_at, q.query_id) AS place
  FROM walk JOIN z ON z.query_id = zero_id JOIN q ON q.query_id = node
  WHERE q.text <> z.text AND node IN (SELECT query_id FROM click_events)),
n AS (SELECT text, COUNT(*) AS n FROM z GROUP BY 1)
SELECT zero_text, rewrite_text, COUNT(*) AS recovered, COUNT(DISTINCT user_id) AS users,
       CAST(((20000 * COUNT(*) + ANY_VALUE(n)) // (2 * ANY_VALUE(n))) / 10000.0 AS DECIMAL(5,4)) AS recovered_share
FROM found JOIN n ON n.text = zero_text WHERE place = 1 GROUP BY 1, 2
