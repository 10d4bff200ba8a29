-- Series of adjacent UTC hours in which over 5 percent of the access lines are server errors.
WITH lines AS (
WITH a AS (
  SELECT log_file, line_no, line,
    regexp_full_match(line, '\S+ \S+ \S+ \[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] "[^" ]+ [^" ]+ [^" ]+" \d{3} (\d+|-)( "[^"]*" "[^"]*")?( \d+(\.\d+)?)?[ \t]*') AS whole,
    regexp_matches(line, '^\S+ \S+ \S+ \[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\]') AS timed,
    regexp_matches(line, '^\S+ \S+ \S+ \[[^\]]*\] "[^" ]+ [^" ]+ [^" ]+"') AS requested
  FROM access_lines)
SELECT log_file, line_no,
  nullif(regexp_extract(line, '^([^ ]+) ', 1), '') AS client_ip,
  CASE WHEN timed THEN try_strptime(regexp_extract(line, '\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]', 1),
                                    '%d/%b/%Y:%H:%M:%S %z') END AS ts,
  CASE WHEN timed THEN CAST(try_strptime(regexp_extract(line, '\[(\d{2}/[A-Za-z]{3}/\d{4}):', 1), '%d/%b/%Y') AS DATE) END AS log_date,
  CASE WHEN requested THEN regexp_extract(line, '\] "([^" ]+) ', 1) END AS method,
  CASE WHEN requested THEN regexp_extract(line, '\] "[^" ]+ ([^" ]+) ', 1) END AS path,
  CASE WHEN whole THEN CAST(regexp_extract(line, '" (\d{3}) ', 1) AS INTEGER) END AS status,
  CASE WHEN whole THEN CAST(coalesce(nullif(regexp_extract(line, '" \d{3} (\d+|-)', 1), '-'), '0') AS BIGINT) END AS bytes,
  CASE WHEN whole THEN try_cast(nullif(regexp_extract(line, '(?:"| -| \d+) (\d+(\.\d+)?)[ \t]*$', 1), '') AS DOUBLE) END AS response_time_ms
FROM a),
h AS (
  SELECT epoch_us(ts) // 3600000000 AS hour, count(*) AS n, count(*) FILTER (WHERE status >= 500) AS bad
  FROM lines WHERE ts IS NOT NULL AND status IS NOT NULL GROUP BY 1),
s AS (SELECT *, hour - row_number() OVER (ORDER BY hour) AS series FROM h WHERE bad * 20 > n)
SELECT make_timestamptz(min(hour) * 3600000000) AS started_at, make_timestamptz((max(hour) + 1) * 3600000000) AS ended_at,
       CAST(sum(n) AS BIGINT) AS n_requests, CAST(sum(bad) AS BIGINT) AS n_errors,
       CASE WHEN bool_or(bad * 100 > n * 15) THEN 'CRITICAL' ELSE 'WARNING' END AS severity
FROM s GROUP BY series
