-- Audited files, failures, rows and runtime of every run beside its gravest logged outcome.
WITH logged AS (
WITH p AS (
  SELECT log_file, line_no, line,
         regexp_full_match(line, '\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] \[[^\]]+\] (?s:.*)') AS m
  FROM etl_log_lines WHERE starts_with(regexp_extract(log_file, '[^/]*$'), 'pipeline_')),
e AS (
  SELECT log_file, line_no,
         CASE WHEN m THEN try_strptime(substr(line, 2, 19), '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN m THEN regexp_extract(line, '^\[[^\]]*\] \[([^\]]+)\]', 1) END AS level,
         CASE WHEN NOT m THEN line
              WHEN regexp_matches(line, '^\[[^\]]*\] \[[^\]]+\] \[[^\] ]+:\d+\] ')
              THEN regexp_replace(line, '^\[[^\]]*\] \[[^\]]+\] \[[^\] ]+:\d+\] ', '')
              ELSE regexp_replace(line, '^\[[^\]]*\] \[[^\]]+\] ', '') END AS message
  FROM p),
s AS (SELECT log_file, line_no AS start_no, ts AS started_at,
             regexp_extract(message, '^Starting ETL Pipeline: (\S+)', 1) AS run_id,
             lead(line_no) OVER (PARTITION BY log_file ORDER BY line_no) AS next_no
      FROM e WHERE regexp_matches(message, '^Starting ETL Pipeline: \S+')),
o AS (
  SELECT s.run_id, s.started_at,
         arg_max(e.ts, e.line_no) FILTER (WHERE e.ts IS NOT NULL) AS ended_at,
         count(*) FILTER (WHERE e.level = 'ERROR') AS n_errors,
         count(*) FILTER (WHERE e.level = 'WARN') AS n_warnings,
         bool_or(contains(e.message, 'FAILED (exit=')) AS failed,
         bool_or(regexp_matches(e.message, '^ETL \S+ completed')) AS completed
  FROM s JOIN e ON e.log_file = s.log_file AND e.line_no >= s.start_no
                AND (s.next_no IS NULL OR e.line_no < s.next_no)
  GROUP BY s.run_id, s.started_at, s.log_file, s.start_no)
SELECT run_id, started_at, ended_at, CAST(date_diff('second', started_at, ended_at) AS BIGINT) AS duration_s,
       n_errors, n_warnings,
       CASE WHEN failed OR NOT completed THEN 'CRITICAL' WHEN n_errors > 0 THEN 'WARNING' ELSE 'INFO' END AS outcome
FROM o),
l AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, source_file ORDER BY ended_at DESC, step DESC) AS place
  FROM load_audit),
a AS (
  SELECT run_id, count(*) AS files, count(*) FILTER (WHERE status NOT IN ('LOADED', 'RELOADED', 'EMPTY')) AS bad,
         CAST(sum(n_rows) AS BIGINT) AS rows_, epoch_us(max(ended_at)) - epoch_us(min(started_at)) AS us
  FROM l WHERE place = 1 GROUP BY run_id),
g AS (
  SELECT run_id, CASE max(CASE outcome WHEN 'CRITICAL' THEN 3 WHEN 'WARNING' THEN 2 ELSE 1 END)
                 WHEN 3 THEN 'CRITICAL' WHEN 2 THEN 'WARNING' ELSE 'INFO' END AS log_outcome
  FROM logged GROUP BY run_id)
SELECT run_id, coalesce(files, 0) AS n_files, coalesce(bad, 0) AS n_failed, coalesce(rows_, 0) AS n_rows,
       us // 1000000 AS runtime_s,
       CASE WHEN files IS NULL THEN NULL WHEN us > 7200000000 OR bad * 100 > files * 15 THEN 'CRITICAL'
            WHEN us > 3600000000 OR bad * 20 > files THEN 'WARNING' ELSE 'INFO' END AS severity,
       log_outcome
FROM a FULL JOIN g USING (run_id)
