-- The 20 most frequent ERROR messages of 2024-02, ties by message.
WITH p AS (
  SELECT try_strptime(substr(line, 2, 19), '%Y-%m-%d %H:%M:%S') AS ts,
         regexp_extract(line, '^\[[^\]]*\] \[([^\]]+)\]', 1) AS level,
         CASE WHEN regexp_matches(line, '^\[[^\]]*\] \[[^\]]+\] \[[^\] ]+:\d+\] ')
              THEN regexp_replace(line, '^\[[^\]]*\] \[[^\]]+\] \[[^\] ]+:\d+\] ', '')
              ELSE regexp_replace(line, '^\[[^\]]*\] \[[^\]]+\] ', '') END AS message
  FROM etl_log_lines
  WHERE starts_with(regexp_extract(log_file, '[^/]*$'), 'pipeline_')
    AND regexp_full_match(line, '\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] \[[^\]]+\] (?s:.*)')),
c AS (SELECT message, count(*) AS count FROM p
      WHERE level = 'ERROR' AND ts >= TIMESTAMP '2024-02-01' AND ts < TIMESTAMP '2024-03-01'
      GROUP BY message)
SELECT CAST(row_number() OVER (ORDER BY count DESC, message) AS INTEGER) AS rank, message, count
FROM c ORDER BY count DESC, message LIMIT 20
