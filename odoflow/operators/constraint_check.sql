-- Violations of keys and checks the storage does not enforce.
WITH pk_p AS (SELECT coalesce(sum(n) FILTER (WHERE id IS NULL OR n > 1), 0) AS v FROM (SELECT id, count(*) AS n FROM profiles GROUP BY id)),
pk_t AS (SELECT coalesce(sum(n) FILTER (WHERE id IS NULL OR n > 1), 0) AS v FROM (SELECT id, count(*) AS n FROM trips GROUP BY id)),
pk_a AS (SELECT coalesce(sum(n) FILTER (WHERE id IS NULL OR n > 1), 0) AS v FROM (SELECT id, count(*) AS n FROM auth_users GROUP BY id)),
ar AS (SELECT row_number() OVER () AS rid, id, email FROM auth_users),
em AS (SELECT count(*) AS v FROM ar a WHERE email IS NOT NULL AND EXISTS (
         SELECT 1 FROM ar b
         WHERE b.email = a.email AND b.rid <> a.rid AND (b.id IS NULL OR a.id IS NULL OR b.id <> a.id))),
tc AS (SELECT count(*) FILTER (WHERE user_id IS NULL) AS un, count(*) FILTER (WHERE created_at IS NULL) AS cn,
              count(*) FILTER (WHERE coalesce(actual_distance, mileage) < 0) AS nd, count(*) FILTER (WHERE end_time < start_time) AS ndur
       FROM trips),
fk AS (SELECT count(*) AS v FROM trips t WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.id = t.user_id))
SELECT 'profiles' AS table_name, 'primary_key' AS rule, CAST(v AS BIGINT) AS violations FROM pk_p
UNION ALL SELECT 'trips', 'primary_key', CAST(v AS BIGINT) FROM pk_t
UNION ALL SELECT 'auth_users', 'primary_key', CAST(v AS BIGINT) FROM pk_a
UNION ALL SELECT 'auth_users', 'unique_email', v FROM em
UNION ALL SELECT 'trips', 'user_id_not_null', un FROM tc
UNION ALL SELECT 'trips', 'created_at_not_null', cn FROM tc
UNION ALL SELECT 'trips', 'non_negative_distance', nd FROM tc
UNION ALL SELECT 'trips', 'non_negative_duration', ndur FROM tc
UNION ALL SELECT 'trips', 'user_foreign_key', v FROM fk
