-- Whole-cell M/D/YYYY real dates as ISO text; everything else unchanged.
WITH v AS (SELECT DISTINCT order_date AS value FROM wh_orders),
p AS (
  SELECT value,
         CASE WHEN regexp_full_match(value, '(\d{1,2})/(\d{1,2})/(\d{4})')
              THEN try_cast(regexp_extract(value, '(\d{4})$', 1) || '-'
                            || lpad(regexp_extract(value, '^(\d{1,2})/', 1), 2, '0') || '-'
                            || lpad(regexp_extract(value, '/(\d{1,2})/', 1), 2, '0') AS DATE)
         END AS d
  FROM v)
SELECT value, coalesce(strftime(d, '%Y-%m-%d'), value) AS normalized FROM p
