-- Per day of the query log: whether rows from 2024-03-15 06:00 UTC on change it, and its figures over the whole log.
WITH q AS (SELECT DISTINCT query_id, session_id, user_id, query_text_normalized, submitted_at, result_count,
                  CAST(timezone('UTC', submitted_at) AS DATE) AS query_date FROM queries),
c AS (SELECT DISTINCT click_id, query_id, clicked_at FROM click_events),
per_query AS (SELECT query_id, COUNT(*) AS clicks, MAX(clicked_at) AS last_click FROM c GROUP BY query_id),
j AS (SELECT q.*, COALESCE(clicks, 0) AS clicks,
             greatest(submitted_at, last_click) >= TIMESTAMPTZ '2024-03-15 06:00:00+00' AS late
      FROM q LEFT JOIN per_query USING (query_id)),
ctr AS (SELECT query_date, COUNT(DISTINCT COALESCE('t' || query_text_normalized, '')) AS ctr_rows,
               COUNT(*) FILTER (clicks > 0) AS clicked_queries
        FROM j WHERE result_count > 0 GROUP BY 1),
staged AS (SELECT query_date, COALESCE(device_type, 'unknown') AS device, COALESCE(platform, 'unknown') AS platform, clicks
           FROM j JOIN sessions s ON s.session_id = j.session_id JOIN users u ON u.user_id = j.user_id),
summary AS (SELECT query_date, COUNT(DISTINCT (device, platform)) AS device_rows, CAST(SUM(clicks) AS BIGINT) AS total_clicks
            FROM staged GROUP BY 1)
SELECT query_date, bool_or(late) AS changed, COALESCE(any_value(ctr_rows), 0) AS ctr_rows,
       COALESCE(any_value(device_rows), 0) AS device_rows, COALESCE(any_value(clicked_queries), 0) AS clicked_queries,
       any_value(total_clicks) AS total_clicks
FROM j LEFT JOIN ctr USING (query_date) LEFT JOIN summary USING (query_date) GROUP BY query_date
