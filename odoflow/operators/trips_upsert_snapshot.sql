-- One row per trip id: the latest version by update time, then creation time.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST) AS rn FROM trips
) WHERE rn = 1
