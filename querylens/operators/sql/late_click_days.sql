-- Per query date: matched clicks, clicks on a later date, latest click date.
WITH q AS (SELECT DISTINCT * FROM queries), c AS (SELECT DISTINCT * FROM click_events)
SELECT CAST(timezone('UTC', q.submitted_at) AS DATE) AS query_date, COUNT(*) AS clicks,
       CAST(SUM(CASE WHEN CAST(timezone('UTC', c.clicked_at) AS DATE) > CAST(timezone('UTC', q.submitted_at) AS DATE) THEN 1 ELSE 0 END) AS BIGINT) AS late_clicks,
       MAX(CAST(timezone('UTC', c.clicked_at) AS DATE)) AS latest_click_date
FROM c JOIN q ON q.query_id = c.query_id GROUP BY 1 ORDER BY 1
