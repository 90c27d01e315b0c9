-- Per-owner 0-100 engagement score.
WITH t AS (SELECT DISTINCT id, user_id, created_at, actual_distance, mileage FROM trips),
u AS (SELECT user_id, count(*) AS n, sum(coalesce(actual_distance, mileage, 0)) AS x,
             CAST(floor((epoch_us(max(created_at)) - epoch_us(min(created_at))) / 86400000000.0) + 1 AS BIGINT) AS d,
             CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(max(created_at))) / 86400000000.0) AS BIGINT) AS i
      FROM t GROUP BY 1)
SELECT user_id, n AS trips, d AS days_active, i AS days_inactive, x AS total_distance,
       round_even(10 * (30 * least(n / 50.0, 1) + 25 * least(10.0 * n / greatest(d, 1), 1)
                        + 25 * greatest(0, (30 - i) / 30.0) + 20 * least(x / 1000.0, 1)), 0) / 10 AS engagement_score
FROM u
