-- Per owner days inactive and step-rule churn probability.
WITH u AS (SELECT user_id, CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(max(created_at))) / 86400000000.0) AS BIGINT) AS d
           FROM trips GROUP BY 1)
SELECT user_id, d AS days_inactive,
       CASE WHEN d <= 7 THEN 0.05 WHEN d <= 14 THEN 0.15 WHEN d <= 30 THEN 0.40 WHEN d <= 60 THEN 0.75 ELSE 0.95 END AS churn_probability
FROM u
