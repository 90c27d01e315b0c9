-- The ten owners with most trips, with contact details and weekly rate.
WITH auth AS (
  SELECT id, email, phone, created_at, coalesce(email_confirmed_at, confirmed_at) AS email_confirmed_at, last_sign_in_at,
         CASE WHEN app_metadata.provider IS NOT NULL AND app_metadata.provider <> '' THEN app_metadata.provider
              ELSE app_metadata.providers[1] END AS provider
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at ASC, last_sign_in_at DESC NULLS LAST) AS rn
        FROM auth_users WHERE id IS NOT NULL) WHERE rn = 1
),
t AS (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage, start_time, end_time FROM trips),
u AS (
  SELECT user_id, count(*) AS trip_count, sum(coalesce(actual_distance, mileage, 0)) AS total_distance,
         coalesce(sum(CASE WHEN epoch_us(end_time) - epoch_us(start_time) > 0 THEN (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 END), 0) AS total_duration_min,
         floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(max(created_at))) / 86400000000.0) AS dl,
         floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(min(created_at))) / 86400000000.0) AS df
  FROM t GROUP BY 1 ORDER BY trip_count DESC, user_id LIMIT 10
)
SELECT u.user_id, p.full_name, a.email, p.phone_number, p.subscription_tier, u.trip_count,
       u.trip_count / greatest(1, u.df / 7.0) AS trips_per_week, u.total_distance, u.total_duration_min,
       CAST(u.dl AS BIGINT) AS days_since_last_trip
FROM u LEFT JOIN profiles p ON p.id = u.user_id LEFT JOIN auth a ON a.id = p.id
