-- Fleet fuel headline.
WITH t AS (SELECT DISTINCT id, actual_distance, mileage, fuel_used FROM trips),
b AS (SELECT coalesce(actual_distance, mileage, 0) AS distance, coalesce(fuel_used, 0) AS fuel FROM t),
f AS (SELECT fuel, CASE WHEN fuel > 0 THEN distance / fuel ELSE 0 END AS mpg, fuel * 3.5 AS cost,
             CASE WHEN distance <> 0 THEN fuel * 3.5 / distance END AS cpm FROM b)
SELECT coalesce(avg(mpg) FILTER (WHERE mpg > 0), 0) AS avg_mpg, coalesce(sum(fuel), 0) AS total_fuel,
       coalesce(sum(cost), 0) AS total_fuel_cost, coalesce(avg(cpm) FILTER (WHERE cpm > 0), 0) AS avg_cost_per_mile
FROM f
