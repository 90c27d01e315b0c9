-- Daily trip log summary, newest first.
WITH logs AS (
  SELECT id AS trip_id, user_id, created_at, coalesce(status, 'unknown') AS status,
         coalesce(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('completed', 'complated'), false) AS is_completed,
         coalesce(actual_distance, mileage, 0) AS distance,
         CASE WHEN epoch_us(end_time) - epoch_us(start_time) > 0 THEN (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 END AS duration_mins,
         start_location, end_location, purpose
  FROM (SELECT DISTINCT id, user_id, created_at, status, actual_distance, mileage, start_time, end_time, start_location, end_location, purpose
        FROM trips WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY)
)
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS period_start, strftime(CAST(created_at AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS period_label,
       count(*) AS trips, count(DISTINCT user_id) AS unique_users, count(*) FILTER (WHERE is_completed) AS completed_trips,
       CAST(round_even(sum(CAST(distance AS DECIMAL(38,9))), 1) AS DOUBLE) AS total_distance,
       round_even(1000.0 * count(*) FILTER (WHERE is_completed) / count(*), 0) / 10 AS completion_rate
FROM logs GROUP BY 1, 2 ORDER BY 1 DESC
