-- Engagement headline over 30 days.
WITH t AS (SELECT DISTINCT id, user_id, created_at FROM trips),
per_user AS (
  SELECT user_id, count(*) AS n,
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY) AS w
  FROM t GROUP BY user_id
),
top10 AS (SELECT n FROM per_user ORDER BY n DESC, user_id LIMIT 10),
a AS (
  SELECT (SELECT count(*) FROM profiles) AS total_users,
         count(*) FILTER (WHERE w > 0) AS active_users,
         coalesce(sum(n), 0) AS all_trips, coalesce(sum(w), 0) AS window_trips,
         count(*) FILTER (WHERE n > 10) AS power_users,
         (SELECT count(*) FILTER (WHERE n > 10) FROM top10) AS power_users_top10
  FROM per_user
)
SELECT total_users, active_users,
       CASE WHEN total_users = 0 THEN 0 ELSE 100.0 * active_users / total_users END AS engagement_rate,
       CASE WHEN total_users = 0 THEN 0 ELSE all_trips / total_users END AS trips_per_user,
       CASE WHEN active_users = 0 THEN 0 ELSE window_trips / active_users END AS trips_per_active_user,
       power_users, power_users_top10,
       CAST(least(100, floor(1.5 * CASE WHEN total_users = 0 THEN 0 ELSE 100.0 * active_users / total_users END)) AS BIGINT) AS activity_score
FROM a
