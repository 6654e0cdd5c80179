-- Observed versus expected clicks per text under p1 = 0.42, decay = 0.4.
WITH q AS (SELECT DISTINCT * FROM queries), c AS (SELECT DISTINCT * FROM click_events),
pr AS (SELECT result_id, COUNT(*) AS clicks FROM c GROUP BY result_id),
g AS (
  SELECT q.query_text_normalized, COUNT(*) AS impressions, COALESCE(SUM(pr.clicks), 0) AS observed_clicks,
         SUM(0.42 * exp(-0.4 * (r.rank - 1))) AS expected_clicks
  FROM search_results r JOIN q ON q.query_id = r.query_id LEFT JOIN pr ON pr.result_id = r.result_id
  GROUP BY q.query_text_normalized)
SELECT query_text_normalized, impressions, CAST(observed_clicks AS BIGINT) AS observed_clicks,
       expected_clicks, observed_clicks / expected_clicks AS click_ratio
FROM g
