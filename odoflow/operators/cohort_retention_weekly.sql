-- Weekly signup cohorts: share of each cohort's trip-logging users active per week offset, gaps 0.
WITH a AS (
  SELECT DISTINCT t.user_id, CAST(date_trunc('week', p.created_at AT TIME ZONE 'UTC') AS DATE) AS cohort_week,
         CAST(date_diff('day', CAST(date_trunc('week', p.created_at AT TIME ZONE 'UTC') AS DATE),
                        CAST(date_trunc('week', t.created_at AT TIME ZONE 'UTC') AS DATE)) / 7 AS INTEGER) AS week_offset
  FROM trips t JOIN profiles p ON t.user_id = p.id
),
base AS (SELECT cohort_week, count(DISTINCT user_id) AS b FROM a GROUP BY 1),
offs AS (SELECT DISTINCT week_offset FROM a),
cnt AS (SELECT cohort_week, week_offset, count(*) AS n FROM a GROUP BY 1, 2)
SELECT base.cohort_week, offs.week_offset, coalesce(cnt.n, 0) AS active_users, 100.0 * coalesce(cnt.n, 0) / base.b AS retention_pct
FROM base CROSS JOIN offs LEFT JOIN cnt ON cnt.cohort_week = base.cohort_week AND cnt.week_offset = offs.week_offset
