-- Each distinct query once.
SELECT DISTINCT * FROM queries
