-- Per query: clicks within 30 minutes of the search, later clicks, first prompt click.
WITH q AS (SELECT DISTINCT query_id, submitted_at FROM queries), c AS (SELECT DISTINCT * FROM click_events)
SELECT q.query_id,
       COUNT(c.click_id) FILTER (WHERE c.clicked_at >= q.submitted_at AND c.clicked_at <= q.submitted_at + INTERVAL 30 MINUTE) AS prompt_clicks,
       COUNT(c.click_id) FILTER (WHERE c.clicked_at > q.submitted_at + INTERVAL 30 MINUTE) AS late_clicks,
       MIN(c.clicked_at) FILTER (WHERE c.clicked_at >= q.submitted_at AND c.clicked_at <= q.submitted_at + INTERVAL 30 MINUTE) AS first_click_at
FROM q LEFT JOIN c ON c.query_id = q.query_id GROUP BY q.query_id
