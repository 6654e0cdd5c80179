-- Violation count per key, not-null, accepted-value and reference rule.
SELECT 'queries_query_id_unique' AS rule, CAST(COUNT(*) - COUNT(DISTINCT query_id) AS BIGINT) AS violations FROM queries
UNION ALL SELECT 'click_events_click_id_unique', COUNT(*) - COUNT(DISTINCT click_id) FROM click_events
UNION ALL SELECT 'queries_user_id_not_null', COUNT(*) FILTER (WHERE user_id IS NULL) FROM queries
UNION ALL SELECT 'click_events_user_id_not_null', COUNT(*) FILTER (WHERE user_id IS NULL) FROM click_events
UNION ALL SELECT 'queries_query_category_accepted', COUNT(*) FILTER (WHERE query_category NOT IN ('informational', 'navigational', 'transactional')) FROM queries
UNION ALL SELECT 'users_device_type_accepted', COUNT(*) FILTER (WHERE device_type NOT IN ('desktop', 'mobile', 'tablet')) FROM users
UNION ALL SELECT 'sessions_platform_accepted', COUNT(*) FILTER (WHERE platform NOT IN ('web', 'ios', 'android')) FROM sessions
UNION ALL SELECT 'queries_result_count_non_negative', COUNT(*) FILTER (WHERE result_count < 0) FROM queries
UNION ALL SELECT 'queries_session_id_in_sessions', COUNT(*) FROM queries q WHERE q.session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sessions s WHERE s.session_id = q.session_id)
UNION ALL SELECT 'queries_user_id_in_users', COUNT(*) FROM queries q WHERE q.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = q.user_id)
UNION ALL SELECT 'sessions_user_id_in_users', COUNT(*) FROM sessions s WHERE s.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)
UNION ALL SELECT 'queries_parent_query_id_in_queries', COUNT(*) FROM queries q WHERE q.parent_query_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM queries p WHERE p.query_id = q.parent_query_id)
UNION ALL SELECT 'search_results_query_id_in_queries', COUNT(*) FROM search_results r WHERE r.query_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM queries q WHERE q.query_id = r.query_id)
UNION ALL SELECT 'click_events_query_id_in_queries', COUNT(*) FROM click_events c WHERE c.query_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM queries q WHERE q.query_id = c.query_id)
UNION ALL SELECT 'click_events_result_id_in_search_results', COUNT(*) FROM click_events c WHERE c.result_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM search_results r WHERE r.result_id = c.result_id)
