-- Distinct trips per UTC clock hour.
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS trips
FROM (SELECT DISTINCT id, created_at FROM trips) GROUP BY 1
