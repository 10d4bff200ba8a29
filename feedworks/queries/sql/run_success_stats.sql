-- Runs started in 2024-02, failed (a FAILED line naming the run), succeeded, success percentage.
WITH p AS (
  SELECT try_strptime(substr(line, 2, 19), '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN regexp_matches(line, '^\[[^\]]*\] \[[^\]]+\] \[[^\] ]+:\d+\] ')
              THEN regexp_replace(line, '^\[[^\]]*\] \[[^\]]+\] \[[^\] ]+:\d+\] ', '')
              ELSE regexp_replace(line, '^\[[^\]]*\] \[[^\]]+\] ', '') END AS message
  FROM etl_log_lines
  WHERE starts_with(regexp_extract(log_file, '[^/]*$'), 'pipeline_')
    AND regexp_full_match(line, '\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] \[[^\]]+\] (?s:.*)')),
s AS (SELECT DISTINCT regexp_extract(message, '^Starting ETL Pipeline: (\S+)', 1) AS run_id FROM p
      WHERE ts >= TIMESTAMP '2024-02-01' AND ts < TIMESTAMP '2024-03-01'
        AND regexp_matches(message, '^Starting ETL Pipeline: \S+')),
f AS (SELECT DISTINCT regexp_extract(message, '^ETL (\S+) FAILED', 1) AS run_id FROM p
      WHERE ts IS NOT NULL AND regexp_matches(message, '^ETL \S+ FAILED')),
c AS (SELECT count(*) AS started, count(*) FILTER (WHERE run_id IN (SELECT run_id FROM f)) AS failed FROM s)
SELECT started, failed, started - failed AS succeeded,
       CASE WHEN started > 0 THEN CAST((started - failed) * 100 // started AS BIGINT) END AS success_pct
FROM c
