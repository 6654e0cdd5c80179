-- Invalid queries and clicks, one row per id, with the first rule each breaks.
WITH q AS (SELECT DISTINCT * FROM queries), c AS (SELECT DISTINCT * FROM click_events),
qr AS (
  SELECT 'queries' AS tbl, query_id AS id,
         CASE WHEN query_text IS NULL THEN 'missing_text'
              WHEN result_count IS NULL OR result_count < 0 THEN 'bad_result_count'
              WHEN query_position < 1 THEN 'bad_position'
              WHEN NOT EXISTS (SELECT 1 FROM sessions s WHERE s.session_id = q.session_id) THEN 'orphan_session' END AS reason
  FROM q),
cr AS (
  SELECT 'click_events' AS tbl, click_id AS id,
         CASE WHEN dwell_time_ms < 0 THEN 'negative_dwell'
              WHEN NOT EXISTS (SELECT 1 FROM search_results r WHERE r.result_id = c.result_id) THEN 'orphan_result'
              WHEN NOT EXISTS (SELECT 1 FROM queries x WHERE x.query_id = c.query_id) THEN 'orphan_query' END AS reason
  FROM c)
SELECT * FROM qr WHERE reason IS NOT NULL
UNION ALL SELECT * FROM cr WHERE reason IS NOT NULL
