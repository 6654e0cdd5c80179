-- Distinct queries per device type of the searching user.
SELECT u.device_type, COUNT(DISTINCT q.query_id) AS queries
FROM queries q JOIN users u ON u.user_id = q.user_id GROUP BY u.device_type
