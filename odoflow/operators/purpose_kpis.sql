-- Business and personal split and total reimbursement.
WITH t AS (SELECT DISTINCT id, purpose, reimbursement FROM trips),
c AS (SELECT CASE WHEN regexp_matches(lower(purpose), 'business|meeting|client|work|office|conference') THEN 'Business'
                  WHEN regexp_matches(lower(purpose), 'personal|home|shopping|doctor|family|vacation') THEN 'Personal'
                  ELSE 'Other' END AS cat, coalesce(reimbursement, 0) AS r FROM t)
SELECT count(*) AS total_trips,
       count(*) FILTER (WHERE cat = 'Business') AS business_trips,
       CASE WHEN count(*) = 0 THEN 0 ELSE 100.0 * count(*) FILTER (WHERE cat = 'Business') / count(*) END AS business_share,
       count(*) FILTER (WHERE cat = 'Personal') AS personal_trips,
       CASE WHEN count(*) = 0 THEN 0 ELSE 100.0 * count(*) FILTER (WHERE cat = 'Personal') / count(*) END AS personal_share,
       coalesce(sum(r), 0) AS total_reimbursement
FROM c
