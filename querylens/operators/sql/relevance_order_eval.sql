-- Gain of clicked results, corrected for position, in the order shown and in that of their relevance scores.
WITH q AS (SELECT DISTINCT query_id, query_category FROM queries),
r AS (SELECT DISTINCT result_id, query_id, rank, relevance_score FROM search_results WHERE query_id IN (SELECT query_id FROM q)),
s AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY rank, result_id) AS shown FROM r),
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY relevance_score DESC NULLS LAST, shown) AS scored FROM s),
g AS (SELECT query_id, SUM(exp(0.4 * (shown - 1)) / log2(shown + 1)) AS shown_gain, SUM(exp(0.4 * (shown - 1)) / log2(scored + 1)) AS score_gain
      FROM p WHERE result_id IN (SELECT result_id FROM click_events) GROUP BY query_id)
SELECT query_category, COUNT(*) AS clicked_queries, AVG(shown_gain) AS shown_gain, AVG(score_gain) AS score_gain,
       AVG(score_gain) / AVG(shown_gain) AS gain_ratio
FROM g JOIN q USING (query_id) GROUP BY query_category
