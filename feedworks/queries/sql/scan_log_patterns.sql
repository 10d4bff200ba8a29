-- Five smallest line numbers per pipeline log file and alarm phrase, with all hits counted.
WITH ph(pattern) AS (VALUES ('FATAL'), ('CRITICAL'), ('OOM'), ('out of memory'), ('disk full'),
  ('connection refused'), ('permission denied'), ('segmentation fault'), ('killed'),
  ('no space left on device')),
h AS (
  SELECT l.log_file, ph.pattern, l.line_no, l.line
  FROM etl_log_lines l JOIN ph ON contains(lower(l.line), lower(ph.pattern))
  WHERE starts_with(regexp_extract(l.log_file, '[^/]*$'), 'pipeline_')),
r AS (SELECT *, row_number() OVER (PARTITION BY log_file, pattern ORDER BY line_no) AS rn,
             count(*) OVER (PARTITION BY log_file, pattern) AS hits_total FROM h)
SELECT log_file, pattern, line_no, line, hits_total FROM r WHERE rn <= 5
