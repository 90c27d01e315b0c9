-- Distinct trips with positive distance and duration, not created after the clock.
WITH t AS (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage, start_time, end_time FROM trips),
d AS (SELECT id, user_id, created_at, coalesce(actual_distance, mileage, 0) AS distance,
             CASE WHEN epoch_us(end_time) - epoch_us(start_time) > 0 THEN (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 END AS duration_min FROM t)
SELECT * FROM d WHERE distance > 0 AND duration_min IS NOT NULL AND created_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
