-- The 100 newest formatted trip log rows of the last 90 days.
WITH auth AS (
  SELECT id, email FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at ASC, last_sign_in_at DESC NULLS LAST) AS rn
        FROM auth_users WHERE id IS NOT NULL) WHERE rn = 1
),
logs AS (
  SELECT id AS trip_id, user_id, created_at, status,
         coalesce(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('completed', 'complated'), false) AS is_completed,
         coalesce(actual_distance, mileage, 0) AS distance,
         CASE WHEN epoch_us(end_time) - epoch_us(start_time) > 0 THEN (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 END AS duration_mins
  FROM (SELECT DISTINCT id, user_id, created_at, status, actual_distance, mileage, start_time, end_time
        FROM trips WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY)
),
newest AS (SELECT * FROM logs ORDER BY created_at DESC, trip_id LIMIT 100)
SELECT n.trip_id, strftime(n.created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') || ' UTC' AS created_utc,
       CASE WHEN n.status IS NULL THEN 'Unknown' ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(n.status, '^\s+|\s+$', '', 'g'), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS status,
       CASE WHEN n.is_completed THEN 'Yes' ELSE 'No' END AS completed,
       printf('%.1f', round_even(n.distance * 10, 0) / 10) || ' mi' AS distance_text,
       CASE WHEN n.duration_mins IS NULL THEN '-' ELSE printf('%.1f', round_even(n.duration_mins * 10, 0) / 10) || ' min' END AS duration_text,
       CASE WHEN p.full_name IS NULL OR p.full_name = '' THEN '-' ELSE p.full_name END AS full_name,
       CASE WHEN a.email IS NULL OR a.email = '' THEN '-' ELSE a.email END AS email,
       CASE WHEN p.phone_number IS NULL OR p.phone_number = '' THEN '-' ELSE p.phone_number END AS phone_number
FROM newest n LEFT JOIN profiles p ON p.id = n.user_id LEFT JOIN auth a ON a.id = n.user_id
