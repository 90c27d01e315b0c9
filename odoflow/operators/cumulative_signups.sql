-- Signups per UTC date with the running all-time total, last 30 signup dates.
WITH d AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS signups FROM profiles GROUP BY 1),
r AS (SELECT date, signups, sum(signups) OVER (ORDER BY date) AS cumulative FROM d)
SELECT date, signups, CAST(cumulative AS BIGINT) AS cumulative FROM r ORDER BY date DESC LIMIT 30
