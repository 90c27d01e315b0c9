-- Each distinct trip with its purpose category, distance, fuel and reimbursement.
WITH t AS (SELECT DISTINCT id, user_id, created_at, purpose, actual_distance, mileage, fuel_used, reimbursement FROM trips)
SELECT id, user_id, created_at, coalesce(purpose, 'Not Specified') AS purpose,
       CASE WHEN regexp_matches(lower(purpose), 'business|meeting|client|work|office|conference') THEN 'Business'
            WHEN regexp_matches(lower(purpose), 'personal|home|shopping|doctor|family|vacation') THEN 'Personal'
            WHEN regexp_matches(lower(purpose), 'delivery|pickup|service') THEN 'Service/Delivery'
            ELSE 'Other' END AS purpose_category,
       coalesce(actual_distance, mileage, 0) AS distance, coalesce(fuel_used, 0) AS fuel_used,
       coalesce(reimbursement, 0) AS reimbursement
FROM t
