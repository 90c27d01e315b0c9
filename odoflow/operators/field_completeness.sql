-- Filled count and percent per key trip field.
WITH t AS (SELECT DISTINCT id, start_location, end_location, purpose, fuel_used, mileage, actual_distance FROM trips)
SELECT 'Start Location' AS field, count(start_location) AS non_null, count(*) AS total,
       CASE WHEN count(*) = 0 THEN 0 ELSE 100.0 * count(start_location) / count(*) END AS percent FROM t
UNION ALL SELECT 'End Location', count(end_location), count(*), CASE WHEN count(*) = 0 THEN 0 ELSE 100.0 * count(end_location) / count(*) END FROM t
UNION ALL SELECT 'Purpose', count(purpose), count(*), CASE WHEN count(*) = 0 THEN 0 ELSE 100.0 * count(purpose) / count(*) END FROM t
UNION ALL SELECT 'Fuel Used', count(fuel_used), count(*), CASE WHEN count(*) = 0 THEN 0 ELSE 100.0 * count(fuel_used) / count(*) END FROM t
UNION ALL SELECT 'Mileage', count(mileage), count(*), CASE WHEN count(*) = 0 THEN 0 ELSE 100.0 * count(mileage) / count(*) END FROM t
UNION ALL SELECT 'Actual Distance', count(actual_distance), count(*), CASE WHEN count(*) = 0 THEN 0 ELSE 100.0 * count(actual_distance) / count(*) END FROM t
