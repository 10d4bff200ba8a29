-- Pipeline log lines split into time, level, caller and message.
WITH p AS (
  SELECT log_file, line_no, line,
         regexp_full_match(line, '\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] \[[^\]]+\] (?s:.*)') AS m,
         regexp_matches(line, '^\[[^\]]*\] \[[^\]]+\] \[[^\] ]+:\d+\] ') AS has_caller
  FROM etl_log_lines WHERE starts_with(regexp_extract(log_file, '[^/]*$'), 'pipeline_'))
SELECT log_file, line_no,
  CASE WHEN m THEN try_strptime(substr(line, 2, 19), '%Y-%m-%d %H:%M:%S') END AS ts,
  CASE WHEN m THEN regexp_extract(line, '^\[[^\]]*\] \[([^\]]+)\]', 1) END AS level,
  CASE WHEN m AND has_caller THEN regexp_extract(line, '^\[[^\]]*\] \[[^\]]+\] \[([^\] ]+:\d+)\] ', 1) END AS caller,
  CASE WHEN m AND has_caller THEN regexp_replace(line, '^\[[^\]]*\] \[[^\]]+\] \[[^\] ]+:\d+\] ', '')
       WHEN m THEN regexp_replace(line, '^\[[^\]]*\] \[[^\]]+\] ', '')
       ELSE line END AS message
FROM p
