-- Normalized login accounts, one row per id.
WITH auth AS (
  SELECT id, email, phone, created_at, coalesce(email_confirmed_at, confirmed_at) AS email_confirmed_at, last_sign_in_at,
         CASE WHEN app_metadata.provider IS NOT NULL AND app_metadata.provider <> '' THEN app_metadata.provider
              ELSE app_metadata.providers[1] END AS provider
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at ASC, last_sign_in_at DESC NULLS LAST) AS rn
        FROM auth_users WHERE id IS NOT NULL) WHERE rn = 1
)
SELECT id, email, phone, provider, created_at, email_confirmed_at, last_sign_in_at FROM auth
