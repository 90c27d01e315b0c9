-- Trips left after deleting trial-tier profiles and their trips.
SELECT * FROM trips t WHERE NOT EXISTS (
  SELECT 1 FROM profiles p WHERE p.id = t.user_id AND lower(regexp_replace(p.subscription_tier, '^\s+|\s+$', '', 'g')) = 'trial')
