-- Trips per UTC hour of day and weekday over the last 30 days.
WITH t AS (
  SELECT DISTINCT id, created_at AT TIME ZONE 'UTC' AS ts FROM trips
  WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY
)
SELECT CAST(hour(ts) AS INTEGER) AS hour,
       count(*) FILTER (WHERE isodow(ts) = 1) AS monday, count(*) FILTER (WHERE isodow(ts) = 2) AS tuesday,
       count(*) FILTER (WHERE isodow(ts) = 3) AS wednesday, count(*) FILTER (WHERE isodow(ts) = 4) AS thursday,
       count(*) FILTER (WHERE isodow(ts) = 5) AS friday, count(*) FILTER (WHERE isodow(ts) = 6) AS saturday,
       count(*) FILTER (WHERE isodow(ts) = 7) AS sunday
FROM t GROUP BY 1
