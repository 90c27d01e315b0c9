-- Growth of new profiles and trips over 7, 30 and 90 days against the period before.
WITH t AS (SELECT DISTINCT id, created_at FROM trips),
src AS (SELECT 'users' AS metric, created_at FROM profiles UNION ALL SELECT 'trips', created_at FROM t),
n(period_days) AS (VALUES (7), (30), (90)),
c AS (
  SELECT metric, n.period_days,
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - to_days(n.period_days)) AS current,
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - to_days(2 * n.period_days)
                            AND created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' - to_days(n.period_days)) AS previous
  FROM (SELECT DISTINCT metric FROM (VALUES ('users'), ('trips')) v(metric)) m CROSS JOIN n
  LEFT JOIN src USING (metric)
  GROUP BY 1, 2
)
SELECT metric, CAST(period_days AS INTEGER) AS period_days, current, previous,
       CASE WHEN previous > 0 THEN 100.0 * (current - previous) / previous WHEN current > 0 THEN 100.0 ELSE 0.0 END AS growth_rate
FROM c
