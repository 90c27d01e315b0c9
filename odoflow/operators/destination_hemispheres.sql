-- Places north and south of the equator.
WITH c AS (SELECT latitude FROM global_destinations WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT 'Northern' AS hemisphere, count(*) FILTER (WHERE latitude > 0) AS places FROM c
UNION ALL
SELECT 'Southern', count(*) FILTER (WHERE latitude < 0) FROM c
