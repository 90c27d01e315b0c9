-- Recurring revenue headline from exact tier prices.
WITH prices(tier, price) AS (VALUES ('free', 0.00), ('basic', 9.99), ('premium', 19.99), ('pro', 39.99), ('enterprise', 99.99)),
p AS (SELECT p.subscription_tier, coalesce(CAST(x.price AS DECIMAL(10,2)), 0) AS price FROM profiles p LEFT JOIN prices x ON p.subscription_tier = x.tier),
a AS (SELECT CAST(sum(price) AS DECIMAL(20,2)) AS mrr, count(*) AS total_users, count(*) FILTER (WHERE price > 0) AS paying_users,
             count(DISTINCT subscription_tier) FILTER (WHERE price > 0) AS paid_tiers FROM p)
SELECT coalesce(mrr, 0) AS mrr, CAST(coalesce(mrr, 0) * 12 AS DECIMAL(20,2)) AS arr,
       CASE WHEN total_users = 0 THEN 0 ELSE CAST(mrr AS DOUBLE) / total_users END AS arpu,
       total_users, paying_users, paid_tiers,
       CASE WHEN total_users = 0 THEN 0 ELSE 100.0 * paying_users / total_users END AS paying_share
FROM a
