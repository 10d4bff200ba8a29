-- ERROR lines keyed by log folder; per key the first, then each one 900 s after the last kept.
WITH RECURSIVE c AS (
  SELECT DISTINCT regexp_extract(log_file, '^(.*)/[^/]*$', 1) AS alert_key,
         try_strptime(substr(line, 2, 19), '%Y-%m-%d %H:%M:%S') AS ts
  FROM etl_log_lines
  WHERE starts_with(regexp_extract(log_file, '[^/]*$'), 'pipeline_')
    AND regexp_full_match(line, '\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] \[ERROR\] (?s:.*)')),
k AS (SELECT * FROM c WHERE ts IS NOT NULL),
e(alert_key, ts) AS (
  SELECT alert_key, min(ts) FROM k GROUP BY alert_key
  UNION ALL
  SELECT e.alert_key, (SELECT min(k.ts) FROM k WHERE k.alert_key = e.alert_key
                       AND k.ts >= e.ts + INTERVAL 900 SECOND)
  FROM e WHERE e.ts IS NOT NULL)
SELECT alert_key, ts FROM e WHERE ts IS NOT NULL
