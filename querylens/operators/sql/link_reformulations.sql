-- Reformulation flags and parent links from session order and category suffixes.
WITH q AS (SELECT DISTINCT query_id, session_id, submitted_at, query_text_normalized, query_category FROM queries),
o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY submitted_at, query_id) AS seq,
         LAG(query_id) OVER (PARTITION BY session_id ORDER BY submitted_at, query_id) AS prev_id,
         COUNT(*) OVER (PARTITION BY session_id) AS n
  FROM q),
f AS (
  SELECT o.*, EXISTS (SELECT 1 FROM refinements r WHERE r.category = o.query_category
                      AND ends_with(o.query_text_normalized, r.suffix)) AS has_suffix
  FROM o)
SELECT query_id, session_id, CAST(seq AS INTEGER) AS seq,
       COALESCE(seq > 1 AND query_text_normalized IS NOT NULL AND has_suffix, FALSE) AS derived_is_reformulation,
       CASE WHEN COALESCE(seq > 1 AND query_text_normalized IS NOT NULL AND has_suffix, FALSE) THEN prev_id END AS derived_parent_id,
       seq = n AS is_session_last
FROM f
