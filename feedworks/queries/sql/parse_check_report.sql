-- Check-result lines of the quality reports split at the first ': '.
WITH r AS (
  SELECT log_file, line_no, line,
         regexp_extract(line, '^\[[^\]]*\] \[[A-Z]+\] ((?s:.*))$', 1) AS rest
  FROM etl_log_lines
  WHERE starts_with(regexp_extract(log_file, '[^/]*$'), 'dq_report_')
    AND regexp_full_match(line, '\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] \[(PASS|WARN|FAIL)\] (?s:.*)'))
SELECT log_file, line_no, try_strptime(substr(line, 2, 19), '%Y-%m-%d %H:%M:%S') AS ts,
       regexp_extract(line, '^\[[^\]]*\] \[([A-Z]+)\]', 1) AS status,
       CASE WHEN strpos(rest, ': ') > 0 THEN substr(rest, 1, strpos(rest, ': ') - 1) ELSE rest END AS check_name,
       CASE WHEN strpos(rest, ': ') > 0 THEN substr(rest, strpos(rest, ': ') + 2) END AS details
FROM r
