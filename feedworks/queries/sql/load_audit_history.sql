-- Last record of every run and file, numbered along each file's history.
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, source_file ORDER BY ended_at DESC, step DESC) AS place,
         regexp_extract(source_file, '[^/]*$') AS base
  FROM load_audit),
k AS (SELECT *, status NOT IN ('LOADED', 'RELOADED', 'EMPTY') AS failed FROM l WHERE place = 1)
SELECT run_id, source_file, table_name, status, n_rows, ended_at, failed,
       row_number() OVER w AS attempt,
       CAST(coalesce(sum(CASE WHEN failed THEN 1 ELSE 0 END)
                     OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS failed_before
FROM k WINDOW w AS (PARTITION BY base ORDER BY ended_at, run_id, source_file)
