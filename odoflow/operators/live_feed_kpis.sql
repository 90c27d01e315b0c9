-- Headline over the 20 feed rows.
WITH t AS (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage, start_time, end_time FROM trips),
f AS (SELECT * FROM t ORDER BY created_at DESC, id LIMIT 20),
r AS (
  SELECT f.created_at, CASE WHEN p.id IS NULL THEN 'Unknown User' ELSE p.full_name END AS u,
         coalesce(nullif(f.actual_distance, 0), f.mileage) AS distance,
         (epoch_us(f.end_time) - epoch_us(f.start_time)) / 60000000.0 AS duration
  FROM f LEFT JOIN profiles p ON p.id = f.user_id
)
SELECT count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 1 HOUR) AS trips_last_hour,
       count(DISTINCT u) AS unique_users, avg(distance) AS avg_distance, avg(duration) AS avg_duration_min
FROM r
