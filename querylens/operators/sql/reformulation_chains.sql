-- Every query reachable from a root by parent links, with depth and id path.
WITH RECURSIVE q AS (SELECT DISTINCT * FROM queries),
chain AS (
  SELECT query_id, session_id, query_text, submitted_at, 1 AS depth, [query_id] AS path
  FROM q WHERE parent_query_id IS NULL
  UNION ALL
  SELECT q.query_id, q.session_id, q.query_text, q.submitted_at, chain.depth + 1,
         list_append(chain.path, q.query_id)
  FROM q JOIN chain ON q.parent_query_id = chain.query_id)
SELECT session_id, CAST(depth AS INTEGER) AS depth, query_id, query_text, submitted_at,
       path AS reformulation_path
FROM chain ORDER BY session_id, submitted_at
