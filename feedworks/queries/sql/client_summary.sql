-- Requests, errors and bytes per client address.
WITH a AS (
  SELECT nullif(regexp_extract(line, '^([^ ]+) ', 1), '') AS client_ip, line,
    regexp_full_match(line, '\S+ \S+ \S+ \[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] "[^" ]+ [^" ]+ [^" ]+" \d{3} (\d+|-)( "[^"]*" "[^"]*")?( \d+(\.\d+)?)?[ \t]*') AS whole
  FROM access_lines)
SELECT client_ip, count(*) AS request_count,
       count(*) FILTER (WHERE whole AND try_cast(regexp_extract(line, '" (\d{3}) ', 1) AS INTEGER) >= 400) AS error_count,
       CAST(coalesce(sum(CASE WHEN whole THEN CAST(coalesce(nullif(regexp_extract(line, '" \d{3} (\d+|-)', 1), '-'), '0') AS BIGINT) END), 0) AS BIGINT) AS bandwidth_bytes
FROM a WHERE client_ip IS NOT NULL GROUP BY client_ip
