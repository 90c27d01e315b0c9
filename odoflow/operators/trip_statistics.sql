-- Overall trip totals, means, recent counts and rate figures.
WITH t AS (
  SELECT DISTINCT id, created_at, actual_distance, mileage, start_time, end_time FROM trips
), d AS (
  SELECT created_at, coalesce(actual_distance, mileage, 0) AS distance,
         CASE WHEN epoch_us(end_time) - epoch_us(start_time) > 0
              THEN (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 END AS duration
  FROM t
), a AS (
  SELECT count(*) AS total_trips,
         coalesce(sum(distance), 0) AS total_distance,
         coalesce(avg(distance), 0) AS avg_distance,
         coalesce(sum(duration), 0) AS total_duration_min,
         coalesce(avg(duration), 0) AS avg_duration_min,
         count(*) FILTER (WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2026-01-01') AS trips_today,
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY) AS trips_this_week,
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY) AS trips_this_month
  FROM d
)
SELECT *, total_duration_min / 60 AS total_hours, total_trips / 30.0 AS trips_per_day,
       trips_this_month / 30.0 AS trips_per_day_30d,
       CASE WHEN avg_duration_min = 0 THEN 0 ELSE avg_distance / (avg_duration_min / 60) END AS avg_speed_mph
FROM a
