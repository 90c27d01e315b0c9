-- Distinct values offered by the signal and expense filters.
WITH auth AS (
  SELECT id, email FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at ASC, last_sign_in_at DESC NULLS LAST) AS rn
        FROM auth_users WHERE id IS NOT NULL) WHERE rn = 1
),
raw AS (SELECT DISTINCT id, user_id, feature_name, timestamp, metadata FROM upgrade_intent_log
        WHERE timestamp >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(metadata, '^\s*\{') AND json_valid(metadata) THEN metadata END AS m,
         CASE WHEN strpos(feature_name, ':') > 0 THEN substring(feature_name, strpos(feature_name, ':') + 1) END AS suffix,
         split_part(feature_name, ':', 1) AS prefix
  FROM raw
),
events AS (
  SELECT e.id, e.timestamp AS event_ts, e.user_id, p.full_name, a.email, p.phone_number,
         coalesce(json_extract_string(m, '$.event_kind'), prefix, 'unknown') AS event_kind,
         coalesce(json_extract_string(m, '$.event_name'), suffix, feature_name) AS event_name,
         coalesce(json_extract_string(m, '$.feature_name'), suffix, feature_name) AS feature_display,
         json_extract_string(m, '$.source') AS source, json_extract_string(m, '$.platform') AS platform,
         json_extract_string(m, '$.flow') AS flow, json_extract_string(m, '$.trip_id') AS trip_id,
         coalesce(json_extract_string(m, '$.subscription_tier'), p.subscription_tier) AS subscription_tier,
         json_extract_string(m, '$.gate_strategy') AS gate_strategy,
         json_extract_string(m, '$.experiment_name') AS experiment_name,
         json_extract_string(m, '$.experiment_variant') AS experiment_variant
  FROM parsed e LEFT JOIN profiles p ON p.id = e.user_id LEFT JOIN auth a ON a.id = e.user_id
),
ev AS (SELECT *, CASE WHEN event_kind = 'upgrade_intent' THEN 'Upgrade Intent' WHEN event_kind = 'conversion_event' THEN 'Conversion Event'
                      ELSE 'Other' END AS event_family FROM events), g AS (SELECT id, 'Gas' AS expense_type, unit AS expense_subtype, coalesce(quantity, 0) * coalesce(unit_price, 0) AS amount,
             user_id, trip_id, created_at, date AS expense_date, vendor, place_name, notes, receipt_image_url
      FROM gas_expenses WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY),
mt AS (SELECT id, 'Maintenance', type, amount, user_id, trip_id, created_at, date, vendor, place_name, notes, receipt_image_url
       FROM maintenance_expenses WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY),
cu AS (SELECT id, 'Custom', name, amount, user_id, trip_id, created_at, date, vendor, place_name, notes, receipt_image_url
       FROM custom_expenses WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY),
owners AS (SELECT DISTINCT id, user_id FROM trips),
te AS (SELECT e.id, 'Trip', coalesce(e.category, 'Trip Expense'),
              CASE WHEN e.cost IS NULL OR NOT (e.cost > 0) THEN coalesce(e.quantity, 0) * coalesce(e.unit_price, 0) ELSE e.cost END,
              CASE WHEN e.user_id IS NULL OR regexp_replace(e.user_id, '^\s+|\s+$', '', 'g') = '' THEN coalesce(o.user_id, '') ELSE e.user_id END,
              e.trip_id, e.created_at, CAST(NULL AS TIMESTAMPTZ), e.merchant, e.location, e.description, e.receipt_url
       FROM trip_expenses e LEFT JOIN owners o ON o.id = e.trip_id
       WHERE e.created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY),
u AS (SELECT * FROM g UNION ALL SELECT * FROM mt UNION ALL SELECT * FROM cu UNION ALL SELECT * FROM te),
ledger AS (
  SELECT u.id, u.expense_type, coalesce(u.expense_subtype, '-') AS expense_subtype, greatest(coalesce(u.amount, 0), 0) AS amount,
         coalesce(u.user_id, '') AS user_id, coalesce(u.trip_id, '') AS trip_id, u.created_at, u.expense_date,
         coalesce(u.vendor, '-') AS vendor, coalesce(u.place_name, '-') AS place_name, coalesce(u.notes, '') AS notes,
         coalesce(u.receipt_image_url, '') AS receipt_image_url,
         regexp_replace(coalesce(u.receipt_image_url, ''), '^\s+|\s+$', '', 'g') <> '' AS has_receipt,
         p.full_name, coalesce(p.subscription_tier, '-') AS subscription_tier,
         CASE WHEN p.full_name IS NOT NULL AND regexp_replace(p.full_name, '^\s+|\s+$', '', 'g') <> '' THEN p.full_name
              WHEN coalesce(u.user_id, '') <> '' THEN substring(u.user_id, 1, 8) || '...' ELSE 'Unknown User' END AS user_display
  FROM u LEFT JOIN profiles p ON p.id = u.user_id
),
v AS (SELECT 'family' AS facet, event_family AS value FROM ev UNION SELECT 'platform', platform FROM ev
      UNION SELECT 'feature', feature_display FROM ev UNION SELECT 'signal_tier', subscription_tier FROM ev
      UNION SELECT 'expense_type', expense_type FROM ledger UNION SELECT 'expense_tier', subscription_tier FROM ledger)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value COLLATE C) AS INTEGER) AS position
FROM v WHERE value IS NOT NULL
