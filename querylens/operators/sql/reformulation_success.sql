-- Chains from queries without a parent down to unrefined ones: how many ended in a click.
WITH RECURSIVE q AS (SELECT DISTINCT * FROM queries),
chain AS (
  SELECT query_id, query_category AS root_category, 1 AS depth FROM q WHERE parent_query_id IS NULL
  UNION ALL
  SELECT q.query_id, chain.root_category, chain.depth + 1 FROM q JOIN chain ON q.parent_query_id = chain.query_id),
g AS (SELECT depth, root_category, COUNT(*) AS chains,
             COUNT(*) FILTER (query_id IN (SELECT query_id FROM click_events)) AS ok
      FROM chain WHERE query_id NOT IN (SELECT parent_query_id FROM q WHERE parent_query_id IS NOT NULL) GROUP BY ALL)
SELECT depth, root_category, chains, ok AS successful_chains,
       CAST(((20000 * ok + chains) // (2 * chains)) / 100.0 AS DECIMAL(5,2)) AS success_pct
FROM g
