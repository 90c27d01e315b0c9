-- The 20 newest trips with owner, tier, distance and signed duration.
WITH t AS (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage, start_time, end_time FROM trips),
f AS (SELECT * FROM t ORDER BY created_at DESC, id LIMIT 20)
SELECT f.id AS trip_id, f.created_at AS time,
       CASE WHEN p.id IS NULL THEN 'Unknown User' ELSE p.full_name END AS "user",
       CASE WHEN p.id IS NULL THEN 'free' ELSE p.subscription_tier END AS tier,
       coalesce(nullif(f.actual_distance, 0), f.mileage) AS distance,
       (epoch_us(f.end_time) - epoch_us(f.start_time)) / 60000000.0 AS duration_min
FROM f LEFT JOIN profiles p ON p.id = f.user_id
