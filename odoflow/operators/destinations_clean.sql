-- Places with both coordinates; missing usage counts are 0.
SELECT id, description, latitude, longitude, coalesce(usage_count, 0) AS usage_count, created_at, updated_at, last_used_at
FROM global_destinations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
