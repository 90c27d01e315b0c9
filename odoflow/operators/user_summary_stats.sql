-- Headline user counts: all profiles, and distinct trip owners in the last 24 hours, 7 and 30 days.
SELECT
  (SELECT count(*) FROM profiles) AS total_users,
  count(DISTINCT CASE WHEN created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 1 DAY THEN user_id END) AS active_users_today,
  count(DISTINCT CASE WHEN created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY THEN user_id END) AS active_users_7d,
  count(DISTINCT CASE WHEN created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY THEN user_id END) AS active_users_30d
FROM trips
