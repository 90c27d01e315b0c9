-- Daily spend per expense type.
WITH g AS (SELECT id, 'Gas' AS expense_type, unit AS expense_subtype, coalesce(quantity, 0) * coalesce(unit_price, 0) AS amount,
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
)
SELECT expense_type, CAST(coalesce(expense_date, created_at) AT TIME ZONE 'UTC' AS DATE) AS day,
       coalesce(sum(amount), 0) AS total_amount, count(*) AS records
FROM ledger GROUP BY 1, 2
