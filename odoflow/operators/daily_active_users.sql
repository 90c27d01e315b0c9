-- Distinct trip owners per UTC day over the last 30 days.
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, count(DISTINCT user_id) AS active_users
FROM trips
WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY 1
