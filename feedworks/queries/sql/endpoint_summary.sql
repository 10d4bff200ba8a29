-- Requests, mean response time and errors per normalized endpoint and method.
WITH a AS (
  SELECT line,
    regexp_full_match(line, '\S+ \S+ \S+ \[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] "[^" ]+ [^" ]+ [^" ]+" \d{3} (\d+|-)( "[^"]*" "[^"]*")?( \d+(\.\d+)?)?[ \t]*') AS whole
  FROM access_lines
  WHERE regexp_matches(line, '^\S+ \S+ \S+ \[[^\]]*\] "[^" ]+ [^" ]+ [^" ]+"')),
r AS (
  SELECT regexp_extract(line, '\] "([^" ]+) ', 1) AS method,
         split_part(regexp_extract(line, '\] "[^" ]+ ([^" ]+) ', 1), '?', 1) AS base,
         CASE WHEN whole THEN CAST(regexp_extract(line, '" (\d{3}) ', 1) AS INTEGER) END AS status,
         CASE WHEN whole THEN try_cast(nullif(regexp_extract(line, '(?:"| -| \d+) (\d+(\.\d+)?)[ \t]*$', 1), '') AS DOUBLE) END AS rt
  FROM a)
SELECT regexp_replace(regexp_replace(base, '/\d+(/|$)', '/:id\1', 'g'), '/\d+(/|$)', '/:id\1', 'g') AS endpoint,
       method, count(*) AS request_count, avg(rt) AS avg_response_time_ms,
       count(*) FILTER (WHERE status >= 400) AS error_count
FROM r GROUP BY ALL
