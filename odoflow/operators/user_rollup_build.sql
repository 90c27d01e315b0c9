-- Per-owner trip rollup.
WITH t AS (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage, start_time, end_time, status FROM trips),
d AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('completed', 'complated') AS done FROM t)
SELECT user_id, count(*) AS trip_count, count(*) FILTER (WHERE done) AS completed_trips,
       sum(coalesce(actual_distance, mileage, 0)) AS total_distance,
       coalesce(sum(CASE WHEN epoch_us(end_time) - epoch_us(start_time) > 0 THEN (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 END), 0) AS total_duration_min,
       min(created_at) AS first_trip_at, max(created_at) AS last_trip_at, min(created_at) FILTER (WHERE done) AS first_completed_trip_at
FROM d GROUP BY 1
