-- Click-weighted least-squares fit of log CTR on rank - 1.
WITH c AS (SELECT DISTINCT * FROM click_events),
r AS (
  SELECT r.rank, COUNT(DISTINCT r.result_id) AS shown, COUNT(c.click_id) AS clicks
  FROM search_results r LEFT JOIN c ON c.result_id = r.result_id GROUP BY r.rank),
u AS (SELECT CAST(clicks AS DOUBLE) AS w, CAST(rank - 1 AS DOUBLE) AS t, ln(clicks / shown) AS y
      FROM r WHERE clicks > 0),
s AS (SELECT SUM(w) AS sw, SUM(w * t) AS swt, SUM(w * y) AS swy, SUM(w * t * t) AS swtt,
             SUM(w * t * y) AS swty, COUNT(*) AS ranks_used FROM u),
f AS (SELECT *, (sw * swty - swt * swy) / NULLIF(sw * swtt - swt * swt, 0) AS slope FROM s)
SELECT CASE WHEN ranks_used >= 2 THEN exp((swy - slope * swt) / sw) END AS p1,
       CASE WHEN ranks_used >= 2 THEN -slope END AS decay, ranks_used
FROM f
