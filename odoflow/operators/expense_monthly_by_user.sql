-- All expenses by owner and month: of the expense date, else of creation.
WITH owners AS (SELECT DISTINCT id, user_id FROM trips),
e AS (SELECT 'Gas' AS kind, user_id, coalesce(date, created_at) AS day, coalesce(quantity, 0) * coalesce(unit_price, 0) AS amount FROM gas_expenses
      UNION ALL SELECT 'Maintenance', user_id, coalesce(date, created_at), amount FROM maintenance_expenses
      UNION ALL SELECT 'Custom', user_id, coalesce(date, created_at), amount FROM custom_expenses
      UNION ALL SELECT 'Trip', CASE WHEN regexp_replace(coalesce(t.user_id, ''), '^\s+|\s+$', '', 'g') = '' THEN o.user_id ELSE t.user_id END,
             t.created_at, CASE WHEN t.cost > 0 THEN t.cost ELSE coalesce(t.quantity, 0) * coalesce(t.unit_price, 0) END
             FROM trip_expenses t LEFT JOIN owners o ON o.id = t.trip_id),
c AS (SELECT kind, coalesce(user_id, '') AS user_id, CAST(date_trunc('month', day) AS DATE) AS month, greatest(coalesce(amount, 0), 0) AS amount FROM e)
SELECT user_id, month, coalesce(sum(amount) FILTER (kind = 'Gas'), 0) AS gas_amount,
       coalesce(sum(amount) FILTER (kind = 'Maintenance'), 0) AS maintenance_amount,
       coalesce(sum(amount) FILTER (kind = 'Custom'), 0) AS custom_amount,
       coalesce(sum(amount) FILTER (kind = 'Trip'), 0) AS trip_amount, sum(amount) AS total_amount, count(*) AS records
FROM c GROUP BY ALL
