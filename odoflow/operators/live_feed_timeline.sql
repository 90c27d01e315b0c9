-- Feed trips per UTC clock hour.
WITH t AS (SELECT DISTINCT id, created_at FROM trips),
f AS (SELECT * FROM t ORDER BY created_at DESC, id LIMIT 20)
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS trips FROM f GROUP BY 1
