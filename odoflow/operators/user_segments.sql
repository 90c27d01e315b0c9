-- Every trip owner with an activity score and segment.
WITH t AS (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage, start_time, end_time FROM trips),
u AS (
  SELECT user_id, count(*) AS trip_count, sum(coalesce(actual_distance, mileage, 0)) AS total_distance,
         avg(coalesce(actual_distance, mileage, 0)) AS avg_distance,
         coalesce(sum((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0), 0) AS total_duration,
         avg((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0) AS avg_duration,
         CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(max(created_at))) / 86400000000.0) AS BIGINT) AS days_inactive
  FROM t GROUP BY 1
),
m AS (SELECT max(total_distance) AS dmax FROM u)
SELECT user_id, trip_count, total_distance, avg_distance, total_duration, avg_duration, days_inactive,
       0.4 * trip_count + 0.3 * CASE WHEN m.dmax > 0 THEN 100.0 * total_distance / m.dmax ELSE 0 END
         + 0.3 * (100 - least(days_inactive, 100)) AS activity_score,
       CASE WHEN days_inactive > 30 THEN 'Churned' WHEN days_inactive > 14 THEN 'At Risk'
            WHEN trip_count >= 20 AND days_inactive <= 7 THEN 'Power User' WHEN trip_count >= 10 THEN 'Regular'
            WHEN trip_count >= 5 THEN 'Casual' ELSE 'New' END AS segment
FROM u, m
