-- Feed row of every distinct trip.
WITH t AS (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage, start_time, end_time FROM trips)
SELECT t.id AS trip_id, t.created_at AS time, CASE WHEN p.id IS NULL THEN 'Unknown User' ELSE p.full_name END AS "user",
       CASE WHEN p.id IS NULL THEN 'free' ELSE p.subscription_tier END AS tier,
       coalesce(nullif(t.actual_distance, 0), t.mileage) AS distance,
       (epoch_us(t.end_time) - epoch_us(t.start_time)) / 60000000.0 AS duration_min
FROM t LEFT JOIN profiles p ON p.id = t.user_id
