-- Trip log headline with mean trips per active day.
WITH logs AS (
  SELECT id AS trip_id, user_id, created_at, coalesce(status, 'unknown') AS status,
         coalesce(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('completed', 'complated'), false) AS is_completed,
         coalesce(actual_distance, mileage, 0) AS distance,
         CASE WHEN epoch_us(end_time) - epoch_us(start_time) > 0 THEN (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 END AS duration_mins,
         start_location, end_location, purpose
  FROM (SELECT DISTINCT id, user_id, created_at, status, actual_distance, mileage, start_time, end_time, start_location, end_location, purpose
        FROM trips WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY)
)
SELECT count(*) AS trips, count(DISTINCT user_id) AS unique_users, count(*) FILTER (WHERE is_completed) AS completed_trips,
       CASE WHEN count(*) = 0 THEN 0 ELSE count(*) / count(DISTINCT CAST(created_at AT TIME ZONE 'UTC' AS DATE)) END AS avg_trips_per_period
FROM logs
