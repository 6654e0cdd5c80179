-- Per domain and rank: click-through, the rank's over all domains, and their ratio before rounding.
WITH c AS (SELECT result_id, COUNT(DISTINCT click_id) AS n FROM click_events GROUP BY 1),
g AS (SELECT domain, rank, COUNT(*) AS shown, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS clicks
      FROM search_results r LEFT JOIN c USING (result_id) GROUP BY ALL),
t AS (SELECT rank, CAST(SUM(shown) AS BIGINT) AS rs, CAST(SUM(clicks) AS BIGINT) AS rc FROM g GROUP BY 1)
SELECT domain, rank, shown, clicks,
       CAST(((20000 * clicks + shown) // (2 * shown)) / 100.0 AS DECIMAL(7,2)) AS ctr_pct,
       CAST(((20000 * rc + rs) // (2 * rs)) / 100.0 AS DECIMAL(7,2)) AS rank_ctr_pct,
       CASE WHEN rc > 0 THEN (clicks / shown) / (rc / rs) END AS lift
FROM g JOIN t USING (rank)
