-- Completeness and counts of missing locations, fuel and purposes.
WITH t AS (SELECT DISTINCT id, start_location, end_location, purpose, fuel_used, mileage, actual_distance FROM trips),
c AS (
  SELECT count(*) AS n, count(start_location) AS s, count(end_location) AS e, count(purpose) AS p,
         count(fuel_used) AS f, count(*) FILTER (WHERE fuel_used = 0) AS fz,
         count(mileage) AS m, count(*) FILTER (WHERE mileage = 0) AS mz,
         count(actual_distance) AS a, count(*) FILTER (WHERE actual_distance = 0) AS az,
         count(*) FILTER (WHERE start_location IS NULL) AS null_start,
         count(*) FILTER (WHERE fuel_used IS NULL OR fuel_used = 0) AS missing_fuel,
         count(*) FILTER (WHERE purpose IS NULL OR purpose = '') AS missing_purpose
  FROM t
)
SELECT 'completeness' AS metric, CASE WHEN n = 0 THEN 0 ELSE 100.0 * (s + e + p + least(f, n - fz) + least(m, n - mz) + least(a, n - az)) / (6 * n) END AS value FROM c
UNION ALL SELECT 'null_start_locations', CAST(null_start AS DOUBLE) FROM c
UNION ALL SELECT 'missing_fuel', CAST(missing_fuel AS DOUBLE) FROM c
UNION ALL SELECT 'missing_purpose', CAST(missing_purpose AS DOUBLE) FROM c
