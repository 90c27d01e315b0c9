-- Which candidate tables exist, with stored row and column counts.
SELECT 'profiles' AS table_name, true AS "exists", count(*) AS row_count, 7 AS column_count FROM profiles
UNION ALL SELECT 'auth_users' AS table_name, true AS "exists", count(*) AS row_count, 8 AS column_count FROM auth_users
UNION ALL SELECT 'trips' AS table_name, true AS "exists", count(*) AS row_count, 21 AS column_count FROM trips
UNION ALL SELECT 'gas_expenses' AS table_name, true AS "exists", count(*) AS row_count, 12 AS column_count FROM gas_expenses
UNION ALL SELECT 'maintenance_expenses' AS table_name, true AS "exists", count(*) AS row_count, 11 AS column_count FROM maintenance_expenses
UNION ALL SELECT 'custom_expenses' AS table_name, true AS "exists", count(*) AS row_count, 11 AS column_count FROM custom_expenses
UNION ALL SELECT 'trip_expenses' AS table_name, true AS "exists", count(*) AS row_count, 12 AS column_count FROM trip_expenses
UNION ALL SELECT 'global_destinations' AS table_name, true AS "exists", count(*) AS row_count, 8 AS column_count FROM global_destinations
UNION ALL SELECT 'upgrade_intent_log' AS table_name, true AS "exists", count(*) AS row_count, 5 AS column_count FROM upgrade_intent_log
UNION ALL SELECT 'query_log' AS table_name, true AS "exists", count(*) AS row_count, 4 AS column_count FROM query_log
UNION ALL SELECT 'users', false, CAST(NULL AS BIGINT), CAST(NULL AS INTEGER)
UNION ALL SELECT 'destinations', false, CAST(NULL AS BIGINT), CAST(NULL AS INTEGER)
