-- Metric readings strictly above 80 (WARNING) and 95 (CRITICAL).
WITH m AS (
  SELECT host, round_ts, check_name, max(value) AS value FROM probe_readings
  WHERE check_name IN ('disk_pct', 'memory_pct', 'cpu_pct') AND value IS NOT NULL
  GROUP BY ALL),
t(severity, lim) AS (VALUES ('WARNING', 80.0), ('CRITICAL', 95.0))
SELECT host || ':' || check_name || ':' || severity AS alert_key, host, round_ts, check_name, severity, value
FROM m JOIN t ON m.value > t.lim
