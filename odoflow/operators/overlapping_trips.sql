-- Trips that share time with other trips of their user.
WITH t AS (SELECT DISTINCT id, user_id, start_time, end_time, reimbursement FROM trips WHERE end_time > start_time),
shared AS (SELECT a.id, epoch_us(greatest(a.start_time, b.start_time)) AS s, epoch_us(least(a.end_time, b.end_time)) AS e
           FROM t a JOIN t b ON a.user_id = b.user_id AND a.id <> b.id AND a.start_time < b.end_time AND b.start_time < a.end_time),
covered AS (SELECT *, max(e) OVER (PARTITION BY id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until FROM shared),
sums AS (SELECT id, count(*) AS n, sum(greatest(e - greatest(s, coalesce(until, s)), 0)) / 60000000.0 AS minutes FROM covered GROUP BY id)
SELECT t.*, n AS overlapping_trips, CAST(minutes AS DOUBLE) AS overlap_minutes FROM t JOIN sums ON sums.id = t.id
