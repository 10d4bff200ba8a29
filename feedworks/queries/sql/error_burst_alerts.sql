-- Per pipeline log file and hour-aligned 15-minute window: errors, warnings, phrase hits.
WITH p AS (
  SELECT log_file, line,
         try_strptime(substr(line, 2, 19), '%Y-%m-%d %H:%M:%S') AS ts,
         regexp_extract(line, '^\[[^\]]*\] \[([^\]]+)\]', 1) AS level
  FROM etl_log_lines
  WHERE starts_with(regexp_extract(log_file, '[^/]*$'), 'pipeline_')
    AND regexp_full_match(line, '\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] \[[^\]]+\] (?s:.*)')),
w AS (
  SELECT log_file, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start,
         count(*) FILTER (WHERE level = 'ERROR') AS n_errors,
         count(*) FILTER (WHERE level = 'WARN') AS n_warnings,
         count(*) FILTER (WHERE regexp_matches(lower(line),
           'fatal|critical|oom|out of memory|disk full|connection refused|permission denied|segmentation fault|killed|no space left on device'))
           AS n_hits
  FROM p WHERE ts IS NOT NULL GROUP BY ALL)
SELECT log_file, window_start, n_errors, n_warnings, n_hits, n_hits > 0 OR n_errors > 10 AS alert
FROM w WHERE n_errors > 0 OR n_warnings > 0 OR n_hits > 0
