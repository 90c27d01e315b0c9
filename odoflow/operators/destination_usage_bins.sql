-- Places per usage band, all five bands present.
WITH c AS (SELECT coalesce(usage_count, 0) AS u FROM global_destinations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
b(bin, label, lower, upper) AS (VALUES (0, '0', 0, 1), (1, '1-4', 1, 5), (2, '5-9', 5, 10), (3, '10-24', 10, 25), (4, '25+', 25, NULL))
SELECT CAST(b.bin AS INTEGER) AS bin, b.label, CAST(b.lower AS BIGINT) AS lower, CAST(b.upper AS BIGINT) AS upper,
       count(c.u) AS places
FROM b LEFT JOIN c ON c.u >= b.lower AND (b.upper IS NULL OR c.u < b.upper)
GROUP BY 1, 2, 3, 4
