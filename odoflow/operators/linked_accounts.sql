-- The person behind each login account.
WITH RECURSIVE contacts AS (
  SELECT DISTINCT id, contact FROM (
    SELECT id, 'email ' || nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS contact FROM auth_users
    UNION ALL SELECT id, 'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') FROM auth_users)
  WHERE id IS NOT NULL AND contact IS NOT NULL),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM contacts a JOIN contacts b USING (contact) WHERE a.id <> b.id),
reached AS (SELECT DISTINCT id AS a, id AS b FROM auth_users WHERE id IS NOT NULL
            UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
SELECT a AS user_id, min(b) AS person_id, count(*) AS accounts FROM reached GROUP BY a
