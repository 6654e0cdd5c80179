-- Every zero-result search, newest first.
SELECT DISTINCT query_id, submitted_at, session_id, user_id, query_text_normalized
FROM queries WHERE result_count = 0
ORDER BY submitted_at DESC, query_id
