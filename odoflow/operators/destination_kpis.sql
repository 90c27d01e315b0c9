-- Places, total and mean usage, and the most used place's short name.
WITH c AS (SELECT id, description, coalesce(usage_count, 0) AS usage_count FROM global_destinations
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
top AS (SELECT description FROM c ORDER BY usage_count DESC, description ASC NULLS LAST, id LIMIT 1)
SELECT count(*) AS places, CAST(coalesce(sum(usage_count), 0) AS BIGINT) AS total_usage,
       coalesce(avg(usage_count), 0) AS avg_usage,
       (SELECT CASE WHEN description IS NULL THEN NULL
                    WHEN contains(description, ',') THEN split_part(description, ',', 1)
                    ELSE substring(description, 1, 20) || '...' END FROM top) AS most_used
FROM c
