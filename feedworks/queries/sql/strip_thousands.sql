-- Thousands separators removed one at a time from the left until none is left.
WITH RECURSIVE v AS (SELECT DISTINCT unit_price AS value FROM wh_orders),
r(value, cur, step) AS (
  SELECT value, value, 0 FROM v
  UNION ALL
  SELECT value, regexp_replace(cur, '(\d),(\d{3})(\D|$)', '\1\2\3'), step + 1
  FROM r WHERE regexp_matches(cur, '(\d),(\d{3})(\D|$)'))
SELECT value, cur AS result FROM (
  SELECT value, cur, row_number() OVER (PARTITION BY value ORDER BY step DESC) AS rn FROM r)
WHERE rn = 1
