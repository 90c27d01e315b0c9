-- Every profile with trip count, distance and duration totals and means, and last trip time.
WITH t AS (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage, start_time, end_time FROM trips),
d AS (
  SELECT user_id, created_at, coalesce(actual_distance, mileage, 0) AS distance,
         CASE WHEN epoch_us(end_time) - epoch_us(start_time) > 0
              THEN (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 END AS duration
  FROM t
),
u AS (
  SELECT user_id, count(*) AS n, sum(distance) AS td, avg(distance) AS ad, sum(duration) AS tdur,
         avg(duration) AS adur, max(created_at) AS last_at
  FROM d GROUP BY user_id
)
SELECT p.id AS user_id, p.full_name, p.phone_number, p.subscription_tier,
       coalesce(u.n, 0) AS trip_count, coalesce(u.td, 0) AS total_distance, coalesce(u.ad, 0) AS avg_distance,
       coalesce(u.tdur, 0) AS total_duration_min, coalesce(u.adur, 0) AS avg_duration_min,
       u.last_at AS last_trip_date
FROM profiles p LEFT JOIN u ON p.id = u.user_id
