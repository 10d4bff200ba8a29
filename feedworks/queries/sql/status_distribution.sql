-- Count and share (of all lines) of each parsed status.
WITH a AS (
  SELECT CASE WHEN regexp_full_match(line, '\S+ \S+ \S+ \[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] "[^" ]+ [^" ]+ [^" ]+" \d{3} (\d+|-)( "[^"]*" "[^"]*")?( \d+(\.\d+)?)?[ \t]*')
              THEN CAST(regexp_extract(line, '" (\d{3}) ', 1) AS INTEGER) END AS status
  FROM access_lines),
t AS (SELECT count(*) AS total FROM access_lines)
SELECT status AS status_code, count(*) AS count,
       CAST(round(CAST(count(*) AS DECIMAL(38, 6)) * 100 / CAST(any_value(t.total) AS DECIMAL(38, 6)), 2) AS DOUBLE) AS percentage
FROM a, t WHERE status IS NOT NULL GROUP BY status
