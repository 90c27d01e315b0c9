-- All-time trips, mean distance and mean positive duration per UTC hour.
WITH t AS (SELECT DISTINCT id, created_at, actual_distance, mileage, start_time, end_time FROM trips)
SELECT CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS trips,
       avg(coalesce(actual_distance, mileage, 0)) AS avg_distance,
       avg(CASE WHEN epoch_us(end_time) - epoch_us(start_time) > 0
                THEN (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 END) AS avg_duration_min
FROM t GROUP BY 1
