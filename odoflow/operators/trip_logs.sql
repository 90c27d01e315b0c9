-- Trip log rows of the last 90 days with owner contact details.
WITH auth AS (
  SELECT id, email, phone, created_at, coalesce(email_confirmed_at, confirmed_at) AS email_confirmed_at, last_sign_in_at,
         CASE WHEN app_metadata.provider IS NOT NULL AND app_metadata.provider <> '' THEN app_metadata.provider
              ELSE app_metadata.providers[1] END AS provider
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at ASC, last_sign_in_at DESC NULLS LAST) AS rn
        FROM auth_users WHERE id IS NOT NULL) WHERE rn = 1
), logs AS (
  SELECT id AS trip_id, user_id, created_at, coalesce(status, 'unknown') AS status,
         coalesce(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('completed', 'complated'), false) AS is_completed,
         coalesce(actual_distance, mileage, 0) AS distance,
         CASE WHEN epoch_us(end_time) - epoch_us(start_time) > 0 THEN (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 END AS duration_mins,
         start_location, end_location, purpose
  FROM (SELECT DISTINCT id, user_id, created_at, status, actual_distance, mileage, start_time, end_time, start_location, end_location, purpose
        FROM trips WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY)
)
SELECT l.trip_id, l.user_id, l.created_at, l.status, l.is_completed, l.distance, l.duration_mins, l.start_location,
       l.end_location, l.purpose, p.full_name, a.email, p.phone_number, p.subscription_tier
FROM logs l LEFT JOIN profiles p ON p.id = l.user_id LEFT JOIN auth a ON a.id = l.user_id
