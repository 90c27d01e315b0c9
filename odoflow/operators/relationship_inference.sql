-- Inferred foreign keys with matching and unmatched row counts.
SELECT 'trips' AS table_name, 'user_id' AS column_name, 'profiles' AS ref_table, count(*) AS with_value, count(*) FILTER (WHERE user_id IN (SELECT id FROM profiles)) AS matched, count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM profiles WHERE id IS NOT NULL)) AS unmatched FROM trips WHERE user_id IS NOT NULL AND user_id <> ''
UNION ALL SELECT 'gas_expenses' AS table_name, 'trip_id' AS column_name, 'trips' AS ref_table, count(*) AS with_value, count(*) FILTER (WHERE trip_id IN (SELECT id FROM trips)) AS matched, count(*) FILTER (WHERE trip_id NOT IN (SELECT id FROM trips WHERE id IS NOT NULL)) AS unmatched FROM gas_expenses WHERE trip_id IS NOT NULL AND trip_id <> ''
UNION ALL SELECT 'gas_expenses' AS table_name, 'user_id' AS column_name, 'profiles' AS ref_table, count(*) AS with_value, count(*) FILTER (WHERE user_id IN (SELECT id FROM profiles)) AS matched, count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM profiles WHERE id IS NOT NULL)) AS unmatched FROM gas_expenses WHERE user_id IS NOT NULL AND user_id <> ''
UNION ALL SELECT 'maintenance_expenses' AS table_name, 'trip_id' AS column_name, 'trips' AS ref_table, count(*) AS with_value, count(*) FILTER (WHERE trip_id IN (SELECT id FROM trips)) AS matched, count(*) FILTER (WHERE trip_id NOT IN (SELECT id FROM trips WHERE id IS NOT NULL)) AS unmatched FROM maintenance_expenses WHERE trip_id IS NOT NULL AND trip_id <> ''
UNION ALL SELECT 'maintenance_expenses' AS table_name, 'user_id' AS column_name, 'profiles' AS ref_table, count(*) AS with_value, count(*) FILTER (WHERE user_id IN (SELECT id FROM profiles)) AS matched, count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM profiles WHERE id IS NOT NULL)) AS unmatched FROM maintenance_expenses WHERE user_id IS NOT NULL AND user_id <> ''
UNION ALL SELECT 'custom_expenses' AS table_name, 'trip_id' AS column_name, 'trips' AS ref_table, count(*) AS with_value, count(*) FILTER (WHERE trip_id IN (SELECT id FROM trips)) AS matched, count(*) FILTER (WHERE trip_id NOT IN (SELECT id FROM trips WHERE id IS NOT NULL)) AS unmatched FROM custom_expenses WHERE trip_id IS NOT NULL AND trip_id <> ''
UNION ALL SELECT 'custom_expenses' AS table_name, 'user_id' AS column_name, 'profiles' AS ref_table, count(*) AS with_value, count(*) FILTER (WHERE user_id IN (SELECT id FROM profiles)) AS matched, count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM profiles WHERE id IS NOT NULL)) AS unmatched FROM custom_expenses WHERE user_id IS NOT NULL AND user_id <> ''
UNION ALL SELECT 'trip_expenses' AS table_name, 'trip_id' AS column_name, 'trips' AS ref_table, count(*) AS with_value, count(*) FILTER (WHERE trip_id IN (SELECT id FROM trips)) AS matched, count(*) FILTER (WHERE trip_id NOT IN (SELECT id FROM trips WHERE id IS NOT NULL)) AS unmatched FROM trip_expenses WHERE trip_id IS NOT NULL AND trip_id <> ''
UNION ALL SELECT 'trip_expenses' AS table_name, 'user_id' AS column_name, 'profiles' AS ref_table, count(*) AS with_value, count(*) FILTER (WHERE user_id IN (SELECT id FROM profiles)) AS matched, count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM profiles WHERE id IS NOT NULL)) AS unmatched FROM trip_expenses WHERE user_id IS NOT NULL AND user_id <> ''
UNION ALL SELECT 'upgrade_intent_log' AS table_name, 'user_id' AS column_name, 'profiles' AS ref_table, count(*) AS with_value, count(*) FILTER (WHERE user_id IN (SELECT id FROM profiles)) AS matched, count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM profiles WHERE id IS NOT NULL)) AS unmatched FROM upgrade_intent_log WHERE user_id IS NOT NULL AND user_id <> ''
