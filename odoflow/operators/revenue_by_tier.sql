-- Users, price, revenue and user share per priced tier.
WITH prices(tier, price) AS (VALUES ('free', 0.00), ('basic', 9.99), ('premium', 19.99), ('pro', 39.99), ('enterprise', 99.99)),
c AS (SELECT subscription_tier, count(*) AS n FROM profiles GROUP BY 1)
SELECT x.tier, CAST(x.price AS DECIMAL(10,2)) AS price, coalesce(c.n, 0) AS users,
       CAST(coalesce(c.n, 0) * x.price AS DECIMAL(20,2)) AS revenue,
       CASE WHEN (SELECT count(*) FROM profiles) = 0 THEN 0 ELSE 100.0 * coalesce(c.n, 0) / (SELECT count(*) FROM profiles) END AS percent_of_users
FROM prices x LEFT JOIN c ON c.subscription_tier = x.tier
