-- Lenient and strict completeness of the six key trip fields.
WITH t AS (SELECT DISTINCT id, start_location, end_location, purpose, fuel_used, mileage, actual_distance FROM trips),
c AS (
  SELECT count(*) AS n, count(start_location) AS s, count(end_location) AS e, count(purpose) AS p,
         count(fuel_used) AS f, count(*) FILTER (WHERE fuel_used = 0) AS fz, count(*) FILTER (WHERE fuel_used <> 0) AS fs,
         count(mileage) AS m, count(*) FILTER (WHERE mileage = 0) AS mz, count(*) FILTER (WHERE mileage <> 0) AS ms,
         count(actual_distance) AS a, count(*) FILTER (WHERE actual_distance = 0) AS az, count(*) FILTER (WHERE actual_distance <> 0) AS as_
  FROM t
)
SELECT CASE WHEN n = 0 THEN 0 ELSE 100.0 * (s + e + p + least(f, n - fz) + least(m, n - mz) + least(a, n - az)) / (6 * n) END AS completeness,
       CASE WHEN n = 0 THEN 0 ELSE 100.0 * (s + e + p + fs + ms + as_) / (6 * n) END AS strict_completeness
FROM c
