-- Alert rows for headline metrics past their thresholds.
WITH eng AS (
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
), pred AS (
WITH w AS (SELECT DISTINCT id, user_id, created_at FROM trips WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY),
lapsed AS (SELECT count(*) AS n FROM (SELECT user_id FROM w GROUP BY 1 HAVING max(created_at) < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY)),
weeks AS (SELECT date_trunc('week', created_at AT TIME ZONE 'UTC') AS wk, count(*) AS n FROM w GROUP BY 1),
last2 AS (SELECT n, row_number() OVER (ORDER BY wk DESC) AS r FROM weeks),
g AS (SELECT CASE WHEN count(*) = 2 AND max(n) FILTER (WHERE r = 2) > 0
                  THEN 100.0 * (max(n) FILTER (WHERE r = 1) - max(n) FILTER (WHERE r = 2)) / max(n) FILTER (WHERE r = 2)
                  ELSE 0.0 END AS growth FROM last2 WHERE r <= 2),
a AS (SELECT count(DISTINCT user_id) AS active30, count(*) AS trips30,
             count(DISTINCT user_id) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY) AS active7 FROM w)
SELECT lapsed.n AS users_at_risk, CASE WHEN a.active30 = 0 THEN 0 ELSE 100.0 * lapsed.n / a.active30 END AS churn_risk_rate,
       g.growth AS weekly_growth_trend,
       least(100.0, CASE WHEN a.active30 = 0 THEN 0 ELSE 10.0 * a.trips30 / a.active30 END) AS engagement_score,
       CAST(floor(a.active7 * (1 + g.growth / 100)) AS BIGINT) AS predicted_active_next_week
FROM lapsed, g, a
), m AS (SELECT eng.total_users, eng.engagement_rate, pred.churn_risk_rate, pred.weekly_growth_trend FROM eng, pred)
SELECT 'low_engagement' AS alert, 'engagement_rate' AS metric, engagement_rate AS value FROM m WHERE engagement_rate < 20
UNION ALL SELECT 'high_churn_risk', 'churn_risk_rate', churn_risk_rate FROM m WHERE churn_risk_rate > 30
UNION ALL SELECT 'negative_growth', 'weekly_growth_trend', weekly_growth_trend FROM m WHERE weekly_growth_trend < -10
UNION ALL SELECT 'no_users', 'total_users', CAST(total_users AS DOUBLE) FROM m WHERE coalesce(total_users, 0) = 0
