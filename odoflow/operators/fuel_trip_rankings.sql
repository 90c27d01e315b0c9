-- Top five trips by highest mpg, highest fuel cost and lowest cost per mile.
WITH t AS (SELECT DISTINCT id, user_id, actual_distance, mileage, fuel_used FROM trips),
b AS (SELECT id, user_id, coalesce(actual_distance, mileage, 0) AS distance, coalesce(fuel_used, 0) AS fuel FROM t),
f AS (SELECT id, user_id, distance, fuel, CASE WHEN fuel > 0 THEN distance / fuel ELSE 0 END AS mpg, fuel * 3.5 AS fuel_cost,
             CASE WHEN distance <> 0 THEN fuel * 3.5 / distance END AS cost_per_mile FROM b),
r AS (
  SELECT 'highest_mpg' AS ranking, row_number() OVER (ORDER BY mpg DESC, id) AS position, * FROM f WHERE mpg > 0
  UNION ALL
  SELECT 'highest_fuel_cost', row_number() OVER (ORDER BY fuel_cost DESC, id), * FROM f
  UNION ALL
  SELECT 'lowest_cost_per_mile', row_number() OVER (ORDER BY cost_per_mile ASC, id), * FROM f WHERE cost_per_mile > 0
)
SELECT ranking, CAST(position AS INTEGER) AS position, id, user_id, distance, fuel, mpg, fuel_cost, cost_per_mile
FROM r WHERE position <= 5
