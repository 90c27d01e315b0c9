-- Northernmost and southernmost place.
WITH c AS (SELECT id, description, latitude, longitude FROM global_destinations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
n AS (SELECT * FROM c ORDER BY latitude DESC, description ASC NULLS LAST, id LIMIT 1),
s AS (SELECT * FROM c ORDER BY latitude ASC, description ASC NULLS LAST, id LIMIT 1)
SELECT 'northernmost' AS extreme, split_part(description, ',', 1) AS name, latitude, longitude FROM n
UNION ALL
SELECT 'southernmost', split_part(description, ',', 1), latitude, longitude FROM s
