-- All-time trips, distance and distinct users per UTC month.
WITH t AS (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage FROM trips)
SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS trips,
       sum(coalesce(actual_distance, mileage, 0)) AS total_distance, count(DISTINCT user_id) AS unique_users
FROM t GROUP BY 1
