-- Purchase and export conversion over the last 30 days.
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
                      ELSE 'Other' END AS event_family FROM events),
c AS (SELECT count(DISTINCT user_id) FILTER (WHERE event_name = 'premium_purchase_started') AS s,
             count(DISTINCT user_id) FILTER (WHERE event_name = 'premium_purchase_completed') AS c,
             count(*) FILTER (WHERE event_name = 'trip_export_attempted') AS a,
             count(*) FILTER (WHERE event_name = 'trip_export_completed') AS d FROM ev)
SELECT s AS purchase_started_users, c AS purchase_completed_users, CASE WHEN s = 0 THEN 0 ELSE 100.0 * c / s END AS purchase_rate,
       a AS export_attempts, d AS export_completions, CASE WHEN a = 0 THEN 0 ELSE 100.0 * d / a END AS export_rate
FROM c
