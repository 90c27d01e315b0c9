-- Per trip fuel economy, cost and cost per mile at 3.50 per gallon.
WITH t AS (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage, fuel_used FROM trips),
b AS (SELECT id, user_id, created_at, coalesce(actual_distance, mileage, 0) AS distance, coalesce(fuel_used, 0) AS fuel FROM t)
SELECT id, user_id, created_at, distance, fuel, CASE WHEN fuel > 0 THEN distance / fuel ELSE 0 END AS mpg,
       fuel * 3.5 AS fuel_cost, CASE WHEN distance <> 0 THEN fuel * 3.5 / distance END AS cost_per_mile
FROM b
