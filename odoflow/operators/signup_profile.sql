-- Profiles per stored tier with whole-table signup figures.
SELECT subscription_tier, count(*) AS profiles,
       (SELECT min(created_at) FROM profiles) AS first_signup,
       (SELECT max(created_at) FROM profiles) AS latest_signup,
       (SELECT count(*) FROM profiles WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY) AS signups_30d
FROM profiles WHERE subscription_tier IS NOT NULL GROUP BY 1
