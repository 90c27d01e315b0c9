-- Profiles idle for more than 14 days, most idle first.
WITH t AS (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage FROM trips),
u AS (SELECT user_id, count(*) AS trip_count, CAST(round_even(sum(CAST(coalesce(actual_distance, mileage, 0) AS DECIMAL(38,9))), 1) AS DOUBLE) AS total_distance,
             max(created_at) AS last_trip FROM t GROUP BY 1),
d AS (SELECT *, CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(last_trip)) / 86400000000.0) AS BIGINT) AS days FROM u)
SELECT p.id AS user_id, p.full_name, p.phone_number, p.subscription_tier, d.trip_count, d.total_distance, d.last_trip,
       d.days AS days_since_last_trip
FROM d JOIN profiles p ON p.id = d.user_id WHERE d.days > 14
