-- Distinct upgrade events per UTC hour and family, all time.
WITH raw AS (SELECT DISTINCT id, feature_name, timestamp, metadata FROM upgrade_intent_log WHERE timestamp IS NOT NULL),
k AS (SELECT timestamp,
             coalesce(CASE WHEN regexp_matches(metadata, '^\s*\{') AND json_valid(metadata) THEN json_extract_string(metadata, '$.event_kind') END,
                      split_part(feature_name, ':', 1), 'unknown') AS kind FROM raw)
SELECT date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS bucket_start,
       CASE WHEN kind = 'upgrade_intent' THEN 'Upgrade Intent' WHEN kind = 'conversion_event' THEN 'Conversion Event' ELSE 'Other' END AS event_family,
       count(*) AS events
FROM k GROUP BY 1, 2
