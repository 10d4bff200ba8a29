-- PASS, WARN and FAIL results reported in 2024-02 (zero when none).
WITH r AS (
  SELECT regexp_extract(line, '^\[[^\]]*\] \[([A-Z]+)\]', 1) AS status,
         try_strptime(substr(line, 2, 19), '%Y-%m-%d %H:%M:%S') AS ts
  FROM etl_log_lines
  WHERE starts_with(regexp_extract(log_file, '[^/]*$'), 'dq_report_')
    AND regexp_full_match(line, '\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] \[(PASS|WARN|FAIL)\] (?s:.*)')),
s(status) AS (VALUES ('PASS'), ('WARN'), ('FAIL'))
SELECT s.status, count(r.status) AS n_results
FROM s LEFT JOIN r ON r.status = s.status AND r.ts >= TIMESTAMP '2024-02-01' AND r.ts < TIMESTAMP '2024-03-01'
GROUP BY s.status
