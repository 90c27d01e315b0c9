-- All-time trips, distance, duration and distinct users per UTC weekday.
WITH t AS (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage, start_time, end_time FROM trips)
SELECT dayname(created_at AT TIME ZONE 'UTC') AS weekday, CAST(isodow(created_at AT TIME ZONE 'UTC') AS INTEGER) AS weekday_number,
       count(*) AS trips, sum(coalesce(actual_distance, mileage, 0)) AS total_distance,
       coalesce(sum(CASE WHEN epoch_us(end_time) - epoch_us(start_time) > 0
                THEN (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 END), 0) AS total_duration_min,
       count(DISTINCT user_id) AS unique_users
FROM t GROUP BY 1, 2
