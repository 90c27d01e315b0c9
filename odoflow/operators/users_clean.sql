-- The legacy users list with a name from the email and a clean email.
SELECT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email,
       CASE WHEN email IS NULL OR email = '' THEN 'Unknown' ELSE split_part(email, '@', 1) END AS name, created_at
FROM auth_users
