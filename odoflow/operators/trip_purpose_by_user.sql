WITH t AS (SELECT DISTINCT id, user_id, purpose, actual_distance, mileage, reimbursement FROM trips),
c AS (SELECT *, CASE
    WHEN regexp_matches(lower(purpose), 'business|meeting|client|work|office|conference') THEN 'Business'
    WHEN regexp_matches(lower(purpose), 'personal|home|shopping|doctor|family|vacation') THEN 'Personal'
    WHEN regexp_matches(lower(purpose), 'delivery|pickup|service') THEN 'Service/Delivery'
    ELSE 'Other' END AS purpose_category FROM t)
SELECT user_id, purpose_category, count(*) AS trips, sum(coalesce(actual_distance, mileage, 0)) AS total_miles,
       sum(coalesce(reimbursement, 0)) AS total_reimbursement
FROM c GROUP BY ALL
