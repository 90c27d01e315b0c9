-- Positive trip fuel economy in 20 equal-width bins.
WITH t AS (SELECT DISTINCT id, actual_distance, mileage, fuel_used FROM trips),
b AS (SELECT coalesce(actual_distance, mileage, 0) AS distance, coalesce(fuel_used, 0) AS fuel FROM t),
p AS (SELECT distance / fuel AS mpg FROM b WHERE fuel > 0 AND distance / fuel > 0),
s AS (SELECT min(mpg) AS lo, max(mpg) AS hi, count(*) AS n FROM p),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) r(i)),
c AS (SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE CAST(least(floor((p.mpg - s.lo) / ((s.hi - s.lo) / 20)) + 1, 20) AS INTEGER) END AS bin,
             count(*) AS trips
      FROM p, s GROUP BY 1)
SELECT bins.bin, s.lo + (bins.bin - 1) * (s.hi - s.lo) / 20 AS lower, s.lo + bins.bin * (s.hi - s.lo) / 20 AS upper,
       coalesce(c.trips, 0) AS trips
FROM bins CROSS JOIN s LEFT JOIN c ON c.bin = bins.bin WHERE s.n > 0
