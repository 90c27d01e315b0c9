-- Per-owner lifetime figures and estimated value.
WITH t AS (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage, start_time, end_time FROM trips),
u AS (
  SELECT user_id, count(*) AS trip_count, sum(coalesce(actual_distance, mileage, 0)) AS total_distance,
         coalesce(sum(CASE WHEN epoch_us(end_time) - epoch_us(start_time) > 0 THEN (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 END), 0) AS total_duration_min,
         min(created_at) AS first_trip_at, max(created_at) AS last_trip_at
  FROM t GROUP BY 1
),
v AS (SELECT *, CAST(floor((epoch_us(last_trip_at) - epoch_us(first_trip_at)) / 86400000000.0) + 1 AS BIGINT) AS days_active FROM u)
SELECT user_id, trip_count, total_distance, total_duration_min, first_trip_at, last_trip_at, days_active,
       trip_count / days_active AS trips_per_day, total_distance / trip_count AS avg_distance_per_trip,
       0.5 * trip_count + 0.1 * total_distance + 0.2 * days_active AS estimated_ltv
FROM v
