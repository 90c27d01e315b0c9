-- Active, new and churned profiles for a 30-day lookback.
WITH last_trip AS (SELECT user_id, max(created_at) AS last_at FROM trips GROUP BY user_id)
SELECT count(*) AS total_users,
       count(*) FILTER (WHERE l.last_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY) AS active_users,
       count(*) FILTER (WHERE p.created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY) AS new_users,
       count(*) FILTER (WHERE l.last_at IS NULL OR l.last_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY) AS churned_users
FROM profiles p LEFT JOIN last_trip l ON p.id = l.user_id
