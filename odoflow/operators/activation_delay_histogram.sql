-- Activated users per delay, for the 30 smallest observed delays.
WITH auth AS (
  SELECT id, email, phone, created_at, coalesce(email_confirmed_at, confirmed_at) AS email_confirmed_at, last_sign_in_at,
         CASE WHEN app_metadata.provider IS NOT NULL AND app_metadata.provider <> '' THEN app_metadata.provider
              ELSE app_metadata.providers[1] END AS provider
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at ASC, last_sign_in_at DESC NULLS LAST) AS rn
        FROM auth_users WHERE id IS NOT NULL) WHERE rn = 1
),
reg AS (SELECT id, CAST(email_confirmed_at AT TIME ZONE 'UTC' AS DATE) AS registration_date FROM auth WHERE email_confirmed_at IS NOT NULL),
first_trip AS (SELECT user_id, CAST(min(created_at) AT TIME ZONE 'UTC' AS DATE) AS first_trip_date FROM trips GROUP BY user_id),
d AS (SELECT r.id, r.registration_date, f.first_trip_date, date_diff('day', r.registration_date, f.first_trip_date) AS delay
      FROM reg r LEFT JOIN first_trip f ON f.user_id = r.id)
SELECT CAST(delay AS INTEGER) AS delay_days, count(*) AS users FROM d WHERE delay IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 30
