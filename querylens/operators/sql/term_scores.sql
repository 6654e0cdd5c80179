-- Popularity score, query weight and result slots per tracked term.
WITH t AS (SELECT DISTINCT category, term FROM terms),
i AS (SELECT term, SUM(interest) AS s, COUNT(*) AS n FROM (SELECT DISTINCT * FROM interest) WHERE interest IS NOT NULL GROUP BY term),
sc AS (SELECT t.category, t.term, CAST(CASE WHEN i.n > 0 THEN greatest(i.s // i.n, 5) ELSE 50 END AS INTEGER) AS score
       FROM t LEFT JOIN i ON i.term = t.term)
SELECT category, term, score, CAST(greatest(1, score // 15) AS INTEGER) AS weight,
       CAST(least(10, greatest(3, score // 10)) AS INTEGER) AS result_slots
FROM sc
