-- Monthly signup cohorts: active users per month offset over all the cohort's signups.
WITH a AS (
  SELECT DISTINCT t.user_id, CAST(date_trunc('month', p.created_at AT TIME ZONE 'UTC') AS DATE) AS cohort_month,
         CAST((year(t.created_at AT TIME ZONE 'UTC') * 12 + month(t.created_at AT TIME ZONE 'UTC'))
              - (year(p.created_at AT TIME ZONE 'UTC') * 12 + month(p.created_at AT TIME ZONE 'UTC')) AS INTEGER) AS month_number
  FROM trips t JOIN profiles p ON t.user_id = p.id
),
size AS (SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS cohort_month, count(*) AS s FROM profiles GROUP BY 1)
SELECT a.cohort_month, a.month_number, count(*) AS users_count, 100.0 * count(*) / max(size.s) AS retention_rate
FROM a JOIN size USING (cohort_month) GROUP BY 1, 2
