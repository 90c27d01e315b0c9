-- Profile leaderboard including profiles without trips.
WITH t AS (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage, start_time, end_time FROM trips),
u AS (
  SELECT user_id, count(*) AS n, sum(coalesce(actual_distance, mileage, 0)) AS td,
         coalesce(sum(CASE WHEN epoch_us(end_time) - epoch_us(start_time) > 0 THEN (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 END), 0) AS tdur,
         max(created_at) AS last_at, min(created_at) AS first_at
  FROM t GROUP BY 1
)
SELECT p.id AS user_id, p.full_name, p.phone_number, p.subscription_tier, coalesce(u.n, 0) AS trip_count,
       coalesce(u.td, 0) AS total_distance, coalesce(u.tdur, 0) AS total_duration_min, u.last_at AS last_trip_date,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(u.last_at)) / 86400000000.0) AS BIGINT) AS days_since_last_trip,
       CASE WHEN u.n IS NULL THEN 0.0
            ELSE u.n / greatest(1, floor(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(u.first_at)) / 86400000000.0) / 7)) END AS trips_per_week
FROM profiles p LEFT JOIN u ON u.user_id = p.id
ORDER BY trip_count DESC, user_id LIMIT 10
