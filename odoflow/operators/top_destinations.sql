-- The ten most used places.
WITH c AS (SELECT id, description, coalesce(usage_count, 0) AS usage_count, last_used_at FROM global_destinations
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY usage_count DESC, description ASC NULLS LAST, id) AS position FROM c)
SELECT CAST(position AS INTEGER) AS position, id,
       CASE WHEN description IS NULL THEN NULL WHEN contains(description, ',') THEN split_part(description, ',', 1)
            ELSE substring(description, 1, 30) || '...' END AS name,
       usage_count, CAST(last_used_at AT TIME ZONE 'UTC' AS DATE) AS last_used_date
FROM r WHERE position <= 10
