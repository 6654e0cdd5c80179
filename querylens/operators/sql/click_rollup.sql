-- Per query id in the click log: distinct clicks, mean and longest non-null dwell.
SELECT query_id, COUNT(*) AS click_count, AVG(dwell_time_ms) AS avg_dwell_ms, MAX(dwell_time_ms) AS max_dwell_ms
FROM (SELECT DISTINCT * FROM click_events) GROUP BY query_id
