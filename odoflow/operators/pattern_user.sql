-- Per owner: trips, distance, positive duration, first and last trip.
WITH t AS (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage, start_time, end_time FROM trips)
SELECT user_id, count(*) AS trip_count, sum(coalesce(actual_distance, mileage, 0)) AS total_distance,
       coalesce(sum(CASE WHEN epoch_us(end_time) - epoch_us(start_time) > 0 THEN (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 END), 0) AS total_duration_min,
       min(created_at) AS first_trip_at, max(created_at) AS last_trip_at
FROM t GROUP BY 1
