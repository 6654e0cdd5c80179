-- Every query's chain root and depth; NULL when the chain breaks or loops.
WITH RECURSIVE q AS (SELECT DISTINCT query_id, parent_query_id FROM queries),
chain AS (
  SELECT query_id, query_id AS root_query_id, 1 AS chain_depth FROM q WHERE parent_query_id IS NULL
  UNION ALL
  SELECT q.query_id, chain.root_query_id, chain.chain_depth + 1
  FROM q JOIN chain ON q.parent_query_id = chain.query_id)
SELECT q.query_id, chain.root_query_id, CAST(chain.chain_depth AS INTEGER) AS chain_depth
FROM q LEFT JOIN chain ON chain.query_id = q.query_id
