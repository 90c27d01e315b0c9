-- Per profile: SQL sums of miles, fuel and reimbursement.
WITH t AS (SELECT DISTINCT id, user_id, actual_distance, mileage, fuel_used, reimbursement FROM trips),
u AS (
  SELECT user_id, sum(coalesce(actual_distance, mileage)) AS total_miles, sum(fuel_used) AS total_fuel,
         sum(reimbursement) AS total_reimbursement
  FROM t GROUP BY user_id
)
SELECT p.id AS user_id, p.full_name, u.total_miles, u.total_fuel, u.total_reimbursement
FROM profiles p LEFT JOIN u ON p.id = u.user_id
