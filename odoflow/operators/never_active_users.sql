-- Profiles whose id matches no trip owner.
SELECT id, full_name, subscription_tier, created_at FROM profiles p
WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.user_id = p.id)
