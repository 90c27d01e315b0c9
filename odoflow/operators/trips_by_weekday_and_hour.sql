-- Trips per weekday and per hour over the last 30 days.
WITH t AS (
  SELECT DISTINCT id, created_at AT TIME ZONE 'UTC' AS ts FROM trips
  WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY
)
SELECT 'weekday' AS dimension, dayname(ts) AS bucket, CAST(isodow(ts) AS INTEGER) AS sort_key, count(*) AS trips
FROM t GROUP BY 2, 3
UNION ALL
SELECT 'hour', CAST(hour(ts) AS VARCHAR), CAST(hour(ts) AS INTEGER), count(*) FROM t GROUP BY 2, 3
