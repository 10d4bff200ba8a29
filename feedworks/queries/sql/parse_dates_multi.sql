-- First of d-MMM-yyyy, M/d/yyyy, d/M/yyyy, M-d-yyyy giving a real date, as ISO text.
WITH v AS (SELECT DISTINCT ship_date AS value FROM wh_shipments),
p AS (
  SELECT value,
    CASE WHEN regexp_full_match(value, '\d{1,2}-[A-Za-z]{3}-\d{4}') THEN try_cast(
      regexp_extract(value, '(\d{4})$', 1) || '-' ||
      lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                              lower(regexp_extract(value, '-([A-Za-z]{3})-', 1))) AS VARCHAR), 2, '0')
      || '-' || lpad(regexp_extract(value, '^(\d{1,2})', 1), 2, '0') AS DATE) END AS f1,
    CASE WHEN regexp_full_match(value, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(
      regexp_extract(value, '(\d{4})$', 1) || '-' || lpad(regexp_extract(value, '^(\d{1,2})', 1), 2, '0')
      || '-' || lpad(regexp_extract(value, '/(\d{1,2})/', 1), 2, '0') AS DATE) END AS f2,
    CASE WHEN regexp_full_match(value, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(
      regexp_extract(value, '(\d{4})$', 1) || '-' || lpad(regexp_extract(value, '/(\d{1,2})/', 1), 2, '0')
      || '-' || lpad(regexp_extract(value, '^(\d{1,2})', 1), 2, '0') AS DATE) END AS f3,
    CASE WHEN regexp_full_match(value, '\d{1,2}-\d{1,2}-\d{4}') THEN try_cast(
      regexp_extract(value, '(\d{4})$', 1) || '-' || lpad(regexp_extract(value, '^(\d{1,2})', 1), 2, '0')
      || '-' || lpad(regexp_extract(value, '-(\d{1,2})-', 1), 2, '0') AS DATE) END AS f4
  FROM v)
SELECT value, coalesce(strftime(coalesce(f1, f2, f3, f4), '%Y-%m-%d'), value) AS result FROM p
