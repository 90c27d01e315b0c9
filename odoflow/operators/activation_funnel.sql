-- Four-stage activation funnel with scaled and true counts.
WITH auth AS (
  SELECT id, email, phone, created_at, coalesce(email_confirmed_at, confirmed_at) AS email_confirmed_at, last_sign_in_at,
         CASE WHEN app_metadata.provider IS NOT NULL AND app_metadata.provider <> '' THEN app_metadata.provider
              ELSE app_metadata.providers[1] END AS provider
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at ASC, last_sign_in_at DESC NULLS LAST) AS rn
        FROM auth_users WHERE id IS NOT NULL) WHERE rn = 1
),
reg AS (SELECT id, CAST(email_confirmed_at AT TIME ZONE 'UTC' AS DATE) AS registration_date FROM auth WHERE email_confirmed_at IS NOT NULL),
first_trip AS (SELECT user_id, CAST(min(created_at) AT TIME ZONE 'UTC' AS DATE) AS first_trip_date FROM trips GROUP BY user_id),
d AS (SELECT r.id, r.registration_date, f.first_trip_date, date_diff('day', r.registration_date, f.first_trip_date) AS delay
      FROM reg r LEFT JOIN first_trip f ON f.user_id = r.id),
c AS (SELECT count(*) AS total, count(first_trip_date) AS act,
             count(*) FILTER (WHERE delay <= 1) AS w1, count(*) FILTER (WHERE delay <= 7) AS w7, count(*) FILTER (WHERE delay <= 30) AS w30 FROM d),
m AS (SELECT total, act, w1, w7, w30,
             CASE WHEN total = 0 THEN 0 ELSE round_even(1000.0 * act / total, 0) / 10 END AS activation_rate,
             CASE WHEN act = 0 THEN 0 ELSE round_even(1000.0 * w1 / act, 0) / 10 END AS d1,
             CASE WHEN act = 0 THEN 0 ELSE round_even(1000.0 * w7 / act, 0) / 10 END AS d7,
             CASE WHEN act = 0 THEN 0 ELSE round_even(1000.0 * w30 / act, 0) / 10 END AS d30 FROM c)
SELECT 1 AS stage_order, 'Registered Users' AS stage, 100.0 AS percent, total AS scaled_count, total AS true_users FROM m
UNION ALL SELECT 2, 'Day 1 Active', d1, CAST(floor(total * d1 / 100) AS BIGINT), w1 FROM m
UNION ALL SELECT 3, 'Day 7 Active', d7, CAST(floor(total * d7 / 100) AS BIGINT), w7 FROM m
UNION ALL SELECT 4, 'Day 30 Active', d30, CAST(floor(total * d30 / 100) AS BIGINT), w30 FROM m
