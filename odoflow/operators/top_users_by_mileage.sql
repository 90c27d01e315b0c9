-- The five profiles with most miles.
WITH t AS (SELECT DISTINCT id, user_id, actual_distance, mileage FROM trips),
u AS (SELECT user_id, count(*) AS trip_count, sum(coalesce(actual_distance, mileage)) AS total_miles FROM t GROUP BY 1)
SELECT u.user_id, p.full_name, u.trip_count, u.total_miles FROM u JOIN profiles p ON p.id = u.user_id
ORDER BY total_miles DESC NULLS LAST, user_id LIMIT 5
