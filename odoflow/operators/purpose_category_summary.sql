-- Trips, distance, fuel and reimbursement per purpose category.
WITH t AS (SELECT DISTINCT id, purpose, actual_distance, mileage, fuel_used, reimbursement FROM trips)
SELECT CASE WHEN regexp_matches(lower(purpose), 'business|meeting|client|work|office|conference') THEN 'Business'
            WHEN regexp_matches(lower(purpose), 'personal|home|shopping|doctor|family|vacation') THEN 'Personal'
            WHEN regexp_matches(lower(purpose), 'delivery|pickup|service') THEN 'Service/Delivery'
            ELSE 'Other' END AS purpose_category,
       count(*) AS trips, sum(coalesce(actual_distance, mileage, 0)) AS total_distance,
       sum(coalesce(fuel_used, 0)) AS total_fuel, sum(coalesce(reimbursement, 0)) AS total_reimbursement
FROM t GROUP BY 1
