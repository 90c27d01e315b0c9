-- The 100 newest signal events, formatted.
WITH auth AS (
  SELECT id, email FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at ASC, last_sign_in_at DESC NULLS LAST) AS rn
        FROM auth_users WHERE id IS NOT NULL) WHERE rn = 1
),
raw AS (SELECT DISTINCT id, user_id, feature_name, timestamp, metadata FROM upgrade_intent_log
        WHERE timestamp >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(metadata, '^\s*\{') AND json_valid(metadata) THEN metadata END AS m,
         CASE WHEN strpos(feature_name, ':') > 0 THEN substring(feature_name, strpos(feature_name, ':') + 1) END AS suffix,
         split_part(feature_name, ':', 1) AS prefix
  FROM raw
),
events AS (
  SELECT e.id, e.timestamp AS event_ts, e.user_id, p.full_name, a.email, p.phone_number,
         coalesce(json_extract_string(m, '$.event_kind'), prefix, 'unknown') AS event_kind,
         coalesce(json_extract_string(m, '$.event_name'), suffix, feature_name) AS event_name,
         coalesce(json_extract_string(m, '$.feature_name'), suffix, feature_name) AS feature_display,
         json_extract_string(m, '$.source') AS source, json_extract_string(m, '$.platform') AS platform,
         json_extract_string(m, '$.flow') AS flow, json_extract_string(m, '$.trip_id') AS trip_id,
         coalesce(json_extract_string(m, '$.subscription_tier'), p.subscription_tier) AS subscription_tier,
         json_extract_string(m, '$.gate_strategy') AS gate_strategy,
         json_extract_string(m, '$.experiment_name') AS experiment_name,
         json_extract_string(m, '$.experiment_variant') AS experiment_variant
  FROM parsed e LEFT JOIN profiles p ON p.id = e.user_id LEFT JOIN auth a ON a.id = e.user_id
),
ev AS (SELECT *, CASE WHEN event_kind = 'upgrade_intent' THEN 'Upgrade Intent' WHEN event_kind = 'conversion_event' THEN 'Conversion Event'
                      ELSE 'Other' END AS event_family,
              array_to_string(list_transform(regexp_extract_all(regexp_replace(replace(event_name, '_', ' '), '^\s+|\s+$', '', 'g'), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda r: CASE WHEN regexp_matches(r, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS action_label
       FROM events),
newest AS (SELECT * FROM ev ORDER BY event_ts DESC NULLS LAST, id LIMIT 100)
SELECT id, event_ts AS time,
       CASE WHEN full_name IS NOT NULL THEN full_name WHEN user_id IS NOT NULL AND user_id <> '' THEN substring(user_id, 1, 8) || '...'
            ELSE 'Unknown User' END AS "user",
       coalesce(email, '-') AS email, coalesce(event_family, '-') AS event_family, coalesce(action_label, '-') AS action_label,
       coalesce(feature_display, '-') AS feature_display, coalesce(source, '-') AS source, coalesce(platform, '-') AS platform,
       coalesce(subscription_tier, '-') AS subscription_tier, coalesce(gate_strategy, '-') AS gate_strategy,
       CASE WHEN experiment_name IS NULL OR regexp_replace(experiment_name, '^\s+|\s+$', '', 'g') = '' THEN '-'
            WHEN experiment_variant IS NOT NULL AND regexp_replace(experiment_variant, '^\s+|\s+$', '', 'g') <> '' THEN experiment_name || ' (' || experiment_variant || ')'
            ELSE experiment_name END AS experiment,
       coalesce(trip_id, '-') AS trip_id
FROM newest
