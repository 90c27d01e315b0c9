-- Users, trips and miles per UTC day of the last week.
WITH t AS (
  SELECT DISTINCT id, user_id, created_at, actual_distance, mileage FROM trips
  WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY
)
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS trip_date, count(DISTINCT user_id) AS active_users,
       count(*) AS trips, sum(coalesce(actual_distance, mileage)) AS total_miles
FROM t GROUP BY 1 ORDER BY 1 DESC
