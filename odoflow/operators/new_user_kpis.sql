-- Headline over accounts created in the last 30 days.
WITH auth AS (
  SELECT id, email, phone, created_at, coalesce(email_confirmed_at, confirmed_at) AS email_confirmed_at, last_sign_in_at,
         CASE WHEN app_metadata.provider IS NOT NULL AND app_metadata.provider <> '' THEN app_metadata.provider
              ELSE app_metadata.providers[1] END AS provider
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at ASC, last_sign_in_at DESC NULLS LAST) AS rn
        FROM auth_users WHERE id IS NOT NULL) WHERE rn = 1
),
n AS (SELECT * FROM auth WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY),
t AS (SELECT DISTINCT id, user_id, created_at, status FROM trips),
r AS (SELECT user_id, count(*) AS total_trips,
             count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('completed', 'complated')) AS completed_trips,
             min(created_at) AS first_trip_at, max(created_at) AS last_trip_at,
             min(created_at) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('completed', 'complated')) AS first_completed_trip_at
      FROM t GROUP BY 1),
d AS (SELECT n.id, n.email, n.provider, n.created_at, n.email_confirmed_at, n.last_sign_in_at, p.full_name, p.subscription_tier,
             coalesce(r.total_trips, 0) AS total_trips, coalesce(r.completed_trips, 0) AS completed_trips,
             coalesce(r.completed_trips, 0) > 0 AS completed_any_trip, r.first_trip_at, r.last_trip_at, r.first_completed_trip_at
      FROM n LEFT JOIN profiles p ON p.id = n.id LEFT JOIN r ON r.user_id = n.id)
SELECT count(*) AS new_users, count(email_confirmed_at) AS email_verified,
       count(*) FILTER (WHERE last_sign_in_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY) AS signed_in_30d,
       count(*) FILTER (WHERE completed_any_trip) AS completed_users,
       CASE WHEN count(*) = 0 THEN 0 ELSE 100.0 * count(*) FILTER (WHERE completed_any_trip) / count(*) END AS completion_rate,
       count(full_name) AS linked_profiles
FROM d
