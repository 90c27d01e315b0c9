-- Earliest, latest and whole days between of every timestamp column.
SELECT 'profiles' AS table_name, 'created_at' AS column_name, min(created_at) AS earliest, max(created_at) AS latest, CAST(coalesce(floor((epoch_us(max(created_at)) - epoch_us(min(created_at))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM profiles
UNION ALL SELECT 'profiles' AS table_name, 'updated_at' AS column_name, min(updated_at) AS earliest, max(updated_at) AS latest, CAST(coalesce(floor((epoch_us(max(updated_at)) - epoch_us(min(updated_at))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM profiles
UNION ALL SELECT 'auth_users' AS table_name, 'created_at' AS column_name, min(created_at) AS earliest, max(created_at) AS latest, CAST(coalesce(floor((epoch_us(max(created_at)) - epoch_us(min(created_at))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM auth_users
UNION ALL SELECT 'auth_users' AS table_name, 'email_confirmed_at' AS column_name, min(email_confirmed_at) AS earliest, max(email_confirmed_at) AS latest, CAST(coalesce(floor((epoch_us(max(email_confirmed_at)) - epoch_us(min(email_confirmed_at))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM auth_users
UNION ALL SELECT 'auth_users' AS table_name, 'confirmed_at' AS column_name, min(confirmed_at) AS earliest, max(confirmed_at) AS latest, CAST(coalesce(floor((epoch_us(max(confirmed_at)) - epoch_us(min(confirmed_at))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM auth_users
UNION ALL SELECT 'auth_users' AS table_name, 'last_sign_in_at' AS column_name, min(last_sign_in_at) AS earliest, max(last_sign_in_at) AS latest, CAST(coalesce(floor((epoch_us(max(last_sign_in_at)) - epoch_us(min(last_sign_in_at))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM auth_users
UNION ALL SELECT 'trips' AS table_name, 'date' AS column_name, min(date) AS earliest, max(date) AS latest, CAST(coalesce(floor((epoch_us(max(date)) - epoch_us(min(date))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM trips
UNION ALL SELECT 'trips' AS table_name, 'start_time' AS column_name, min(start_time) AS earliest, max(start_time) AS latest, CAST(coalesce(floor((epoch_us(max(start_time)) - epoch_us(min(start_time))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM trips
UNION ALL SELECT 'trips' AS table_name, 'end_time' AS column_name, min(end_time) AS earliest, max(end_time) AS latest, CAST(coalesce(floor((epoch_us(max(end_time)) - epoch_us(min(end_time))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM trips
UNION ALL SELECT 'trips' AS table_name, 'created_at' AS column_name, min(created_at) AS earliest, max(created_at) AS latest, CAST(coalesce(floor((epoch_us(max(created_at)) - epoch_us(min(created_at))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM trips
UNION ALL SELECT 'trips' AS table_name, 'updated_at' AS column_name, min(updated_at) AS earliest, max(updated_at) AS latest, CAST(coalesce(floor((epoch_us(max(updated_at)) - epoch_us(min(updated_at))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM trips
UNION ALL SELECT 'gas_expenses' AS table_name, 'created_at' AS column_name, min(created_at) AS earliest, max(created_at) AS latest, CAST(coalesce(floor((epoch_us(max(created_at)) - epoch_us(min(created_at))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM gas_expenses
UNION ALL SELECT 'gas_expenses' AS table_name, 'date' AS column_name, min(date) AS earliest, max(date) AS latest, CAST(coalesce(floor((epoch_us(max(date)) - epoch_us(min(date))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM gas_expenses
UNION ALL SELECT 'maintenance_expenses' AS table_name, 'created_at' AS column_name, min(created_at) AS earliest, max(created_at) AS latest, CAST(coalesce(floor((epoch_us(max(created_at)) - epoch_us(min(created_at))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM maintenance_expenses
UNION ALL SELECT 'maintenance_expenses' AS table_name, 'date' AS column_name, min(date) AS earliest, max(date) AS latest, CAST(coalesce(floor((epoch_us(max(date)) - epoch_us(min(date))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM maintenance_expenses
UNION ALL SELECT 'custom_expenses' AS table_name, 'created_at' AS column_name, min(created_at) AS earliest, max(created_at) AS latest, CAST(coalesce(floor((epoch_us(max(created_at)) - epoch_us(min(created_at))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM custom_expenses
UNION ALL SELECT 'custom_expenses' AS table_name, 'date' AS column_name, min(date) AS earliest, max(date) AS latest, CAST(coalesce(floor((epoch_us(max(date)) - epoch_us(min(date))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM custom_expenses
UNION ALL SELECT 'trip_expenses' AS table_name, 'created_at' AS column_name, min(created_at) AS earliest, max(created_at) AS latest, CAST(coalesce(floor((epoch_us(max(created_at)) - epoch_us(min(created_at))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM trip_expenses
UNION ALL SELECT 'global_destinations' AS table_name, 'created_at' AS column_name, min(created_at) AS earliest, max(created_at) AS latest, CAST(coalesce(floor((epoch_us(max(created_at)) - epoch_us(min(created_at))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM global_destinations
UNION ALL SELECT 'global_destinations' AS table_name, 'updated_at' AS column_name, min(updated_at) AS earliest, max(updated_at) AS latest, CAST(coalesce(floor((epoch_us(max(updated_at)) - epoch_us(min(updated_at))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM global_destinations
UNION ALL SELECT 'global_destinations' AS table_name, 'last_used_at' AS column_name, min(last_used_at) AS earliest, max(last_used_at) AS latest, CAST(coalesce(floor((epoch_us(max(last_used_at)) - epoch_us(min(last_used_at))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM global_destinations
UNION ALL SELECT 'upgrade_intent_log' AS table_name, 'timestamp' AS column_name, min(timestamp) AS earliest, max(timestamp) AS latest, CAST(coalesce(floor((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM upgrade_intent_log
UNION ALL SELECT 'query_log' AS table_name, 'timestamp' AS column_name, min(timestamp) AS earliest, max(timestamp) AS latest, CAST(coalesce(floor((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 86400000000.0), 0) AS BIGINT) AS span_days FROM query_log
