-- Purchases with the upgrade intent that gets the credit.
WITH raw AS (SELECT DISTINCT id, user_id, feature_name, timestamp, metadata FROM upgrade_intent_log WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
parsed AS (SELECT *, CASE WHEN regexp_matches(metadata, '^\s*\{') AND json_valid(metadata) THEN metadata END AS m,
                  CASE WHEN strpos(feature_name, ':') > 0 THEN substring(feature_name, strpos(feature_name, ':') + 1) END AS suffix FROM raw),
events AS (SELECT id, user_id, timestamp AS at, coalesce(json_extract_string(m, '$.event_kind'), split_part(feature_name, ':', 1)) AS kind,
                  coalesce(json_extract_string(m, '$.event_name'), suffix, feature_name) AS name,
                  coalesce(json_extract_string(m, '$.feature_name'), suffix, feature_name, 'Unknown') AS feature FROM parsed),
pairs AS (SELECT p.id AS purchase_id, p.user_id, p.at AS purchased_at, i.id AS intent_id, i.feature, i.at AS intent_at,
                 count(i.id) OVER (PARTITION BY p.id) AS intents_before, row_number() OVER (PARTITION BY p.id ORDER BY i.at DESC NULLS LAST, i.id) AS place
          FROM events p LEFT JOIN events i ON i.user_id = p.user_id AND i.kind = 'upgrade_intent' AND i.at < p.at
          WHERE p.name = 'premium_purchase_completed')
SELECT purchase_id, user_id, purchased_at, intents_before, intent_id, feature, (epoch_us(purchased_at) - epoch_us(intent_at)) / 3600000000.0 AS hours_to_purchase
FROM pairs WHERE place = 1
