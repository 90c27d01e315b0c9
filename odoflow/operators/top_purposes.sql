-- The ten most frequent purpose texts.
WITH t AS (SELECT DISTINCT id, purpose FROM trips)
SELECT coalesce(purpose, 'Not Specified') AS purpose, count(*) AS trips FROM t GROUP BY 1
ORDER BY trips DESC, purpose COLLATE C LIMIT 10
