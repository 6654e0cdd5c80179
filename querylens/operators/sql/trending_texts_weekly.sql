-- Each week's twenty texts with the largest rise over their mean of the four weeks before.
WITH q AS (SELECT DISTINCT * FROM queries),
w AS (SELECT CAST(date_trunc('week', timezone('UTC', submitted_at)) AS DATE) AS week_start, query_text_normalized, COUNT(*) AS searches
      FROM q GROUP BY ALL),
ok AS (SELECT DISTINCT a.week_start FROM w a WHERE 4 = (
         SELECT COUNT(DISTINCT b.week_start) FROM w b WHERE b.week_start BETWEEN a.week_start - 28 AND a.week_start - 7)),
r AS (
  SELECT a.week_start, a.query_text_normalized, a.searches, COALESCE(SUM(b.searches), 0) / 4 AS baseline
  FROM w a LEFT JOIN w b ON b.query_text_normalized = a.query_text_normalized
                        AND b.week_start BETWEEN a.week_start - 28 AND a.week_start - 7
  WHERE a.week_start IN (FROM ok) AND a.query_text_normalized IS NOT NULL GROUP BY ALL),
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY week_start ORDER BY searches - baseline DESC, query_text_normalized) AS place
      FROM r WHERE searches > baseline)
SELECT week_start, query_text_normalized, CAST(place AS INTEGER) AS place, searches, baseline, searches - baseline AS rise
FROM p WHERE place <= 20 ORDER BY week_start, place
