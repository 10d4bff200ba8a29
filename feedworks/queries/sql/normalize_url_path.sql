-- Distinct paths cut at '?' with all-digit segments as :id (two passes catch neighbours).
WITH p AS (
  SELECT DISTINCT regexp_extract(line, '^\S+ \S+ \S+ \[[^\]]*\] "[^" ]+ ([^" ]+) [^" ]+"', 1) AS path
  FROM access_lines
  WHERE regexp_matches(line, '^\S+ \S+ \S+ \[[^\]]*\] "[^" ]+ [^" ]+ [^" ]+"')),
c AS (SELECT path, split_part(path, '?', 1) AS base FROM p)
SELECT path, regexp_replace(regexp_replace(base, '/\d+(/|$)', '/:id\1', 'g'), '/\d+(/|$)', '/:id\1', 'g') AS endpoint
FROM c
