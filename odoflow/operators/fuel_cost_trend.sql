-- Least-squares line of fuel cost on distance.
WITH t AS (SELECT DISTINCT id, actual_distance, mileage, fuel_used FROM trips),
b AS (SELECT coalesce(actual_distance, mileage, 0) AS x, coalesce(fuel_used, 0) * 3.5 AS y FROM t)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r2
FROM b WHERE x > 0 AND y > 0
