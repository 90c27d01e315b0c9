-- Owners active in the last 30 days but not in the last 7.
SELECT DISTINCT user_id FROM trips WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY
EXCEPT
SELECT DISTINCT user_id FROM trips WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY
