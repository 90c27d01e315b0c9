-- Lapsed users, churn risk, week-on-week growth, engagement score and next-week forecast.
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
