-- Threshold alerts fanned out to channels by severity.
WITH m AS (
  SELECT host, round_ts, check_name, max(value) AS value FROM probe_readings
  WHERE check_name IN ('disk_pct', 'memory_pct', 'cpu_pct') AND value IS NOT NULL
  GROUP BY ALL),
t(severity, lim) AS (VALUES ('WARNING', 80.0), ('CRITICAL', 95.0)),
a AS (SELECT host || ':' || check_name || ':' || severity AS alert_key, round_ts, severity
      FROM m JOIN t ON m.value > t.lim),
ch(severity, channel) AS (VALUES ('INFO', 'chat'), ('WARNING', 'chat'), ('WARNING', 'email'),
  ('CRITICAL', 'chat'), ('CRITICAL', 'email'), ('CRITICAL', 'pager'))
SELECT a.alert_key, a.round_ts, a.severity, ch.channel FROM a JOIN ch ON a.severity = ch.severity
