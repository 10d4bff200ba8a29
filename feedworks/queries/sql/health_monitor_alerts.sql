-- Failure-set changes (no cool-down) and cooled-down metric thresholds, routed by severity.
WITH RECURSIVE r AS (
  SELECT host, round_ts,
         coalesce(string_agg(DISTINCT check_name, ',' ORDER BY check_name) FILTER (WHERE NOT ok), '') AS failing
  FROM probe_readings GROUP BY host, round_ts),
l AS (SELECT *, coalesce(lag(failing) OVER (PARTITION BY host ORDER BY round_ts), '') AS prev FROM r),
sets AS (SELECT DISTINCT 'health:' || host AS alert_key, round_ts AS ts, 'WARNING' AS severity
         FROM l WHERE failing <> '' AND failing <> prev),
m AS (SELECT host, round_ts, check_name, max(value) AS value FROM probe_readings
      WHERE check_name IN ('disk_pct', 'memory_pct', 'cpu_pct') AND value IS NOT NULL GROUP BY ALL),
t(severity, lim) AS (VALUES ('WARNING', 80.0), ('CRITICAL', 95.0)),
k AS (SELECT DISTINCT host || ':' || check_name || ':' || t.severity AS alert_key, round_ts AS ts, t.severity
      FROM m JOIN t ON m.value > t.lim),
e(alert_key, ts) AS (
  SELECT alert_key, min(ts) FROM k GROUP BY alert_key
  UNION ALL
  SELECT e.alert_key, (SELECT min(k.ts) FROM k WHERE k.alert_key = e.alert_key
                       AND k.ts >= e.ts + INTERVAL 900 SECOND)
  FROM e WHERE e.ts IS NOT NULL),
kept AS (SELECT e.alert_key, e.ts, regexp_extract(e.alert_key, '[^:]*$') AS severity FROM e WHERE e.ts IS NOT NULL
         UNION ALL SELECT alert_key, ts, severity FROM sets),
ch(severity, channel) AS (VALUES ('INFO', 'chat'), ('WARNING', 'chat'), ('WARNING', 'email'),
  ('CRITICAL', 'chat'), ('CRITICAL', 'email'), ('CRITICAL', 'pager'))
SELECT kept.alert_key, kept.ts, kept.severity, ch.channel FROM kept JOIN ch ON kept.severity = ch.severity
