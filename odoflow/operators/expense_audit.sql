-- Expenses of unusual amount, and those that repeat another.
WITH g AS (SELECT id, 'Gas' AS expense_type, unit AS expense_subtype, coalesce(quantity, 0) * coalesce(unit_price, 0) AS amount,
             user_id, trip_id, created_at, date AS expense_date, vendor, place_name, notes, receipt_image_url
      FROM gas_expenses),
mt AS (SELECT id, 'Maintenance', type, amount, user_id, trip_id, created_at, date, vendor, place_name, notes, receipt_image_url
       FROM maintenance_expenses),
cu AS (SELECT id, 'Custom', name, amount, user_id, trip_id, created_at, date, vendor, place_name, notes, receipt_image_url
       FROM custom_expenses),
owners AS (SELECT DISTINCT id, user_id FROM trips),
te AS (SELECT e.id, 'Trip', coalesce(e.category, 'Trip Expense'),
              CASE WHEN e.cost IS NULL OR NOT (e.cost > 0) THEN coalesce(e.quantity, 0) * coalesce(e.unit_price, 0) ELSE e.cost END,
              CASE WHEN e.user_id IS NULL OR regexp_replace(e.user_id, '^\s+|\s+$', '', 'g') = '' THEN coalesce(o.user_id, '') ELSE e.user_id END,
              e.trip_id, e.created_at, CAST(NULL AS TIMESTAMPTZ), e.merchant, e.location, e.description, e.receipt_url
       FROM trip_expenses e LEFT JOIN owners o ON o.id = e.trip_id),
u AS (SELECT * FROM g UNION ALL SELECT * FROM mt UNION ALL SELECT * FROM cu UNION ALL SELECT * FROM te),
ledger AS (SELECT expense_type, id, coalesce(user_id, '') AS user_id, created_at, greatest(coalesce(amount, 0), 0) AS amount,
                  CAST(coalesce(expense_date, created_at) AS DATE) AS day FROM u),
typical AS (SELECT expense_type, median(amount) AS typical_amount FROM ledger WHERE amount > 0 GROUP BY ALL),
marked AS (SELECT *, trim(user_id) <> '' AND round_even(amount, 2) > 0 AS counts FROM ledger),
judged AS (SELECT m.expense_type, id, user_id, created_at, amount, typical_amount, coalesce(amount > 10 * typical_amount, false) AS is_high,
                  CASE WHEN counts THEN count(*) OVER (PARTITION BY counts, user_id, day, round_even(amount, 2)) - 1 ELSE 0 END AS repeats
           FROM marked m LEFT JOIN typical t ON t.expense_type = m.expense_type)
SELECT * FROM judged WHERE is_high OR repeats > 0
