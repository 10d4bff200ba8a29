-- Alerting burst windows per log file name, thinned by a 900 s cool-down, to chat and email.
WITH RECURSIVE p AS (
  SELECT log_file, line,
         try_strptime(substr(line, 2, 19), '%Y-%m-%d %H:%M:%S') AS ts,
         regexp_extract(line, '^\[[^\]]*\] \[([^\]]+)\]', 1) AS level
  FROM etl_log_lines
  WHERE starts_with(regexp_extract(log_file, '[^/]*$'), 'pipeline_')
    AND regexp_full_match(line, '\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] \[[^\]]+\] (?s:.*)')),
w AS (
  SELECT log_file, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start,
         count(*) FILTER (WHERE level = 'ERROR') AS n_errors,
         count(*) FILTER (WHERE regexp_matches(lower(line),
           'fatal|critical|oom|out of memory|disk full|connection refused|permission denied|segmentation fault|killed|no space left on device'))
           AS n_hits
  FROM p WHERE ts IS NOT NULL GROUP BY ALL),
k AS (SELECT DISTINCT 'logmon_' || regexp_extract(log_file, '[^/]*$') AS alert_key,
             window_start + INTERVAL 15 MINUTE AS ts
      FROM w WHERE n_hits > 0 OR n_errors > 10),
e(alert_key, ts) AS (
  SELECT alert_key, min(ts) FROM k GROUP BY alert_key
  UNION ALL
  SELECT e.alert_key, (SELECT min(k.ts) FROM k WHERE k.alert_key = e.alert_key
                       AND k.ts >= e.ts + INTERVAL 900 SECOND)
  FROM e WHERE e.ts IS NOT NULL),
ch(channel) AS (VALUES ('chat'), ('email'))
SELECT alert_key, ts, 'WARNING' AS severity, channel FROM e, ch WHERE ts IS NOT NULL
