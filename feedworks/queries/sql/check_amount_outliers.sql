-- Today's numeric transaction amounts whose absolute value is above 1000000.
WITH t AS (
  SELECT regexp_replace(amount, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS v
  FROM wh_transactions WHERE _load_date = DATE '2024-03-31'),
c AS (SELECT count(*) FILTER (WHERE regexp_full_match(v, '[+-]?\d+(\.\d+)?')
                              AND abs(try_cast(v AS DOUBLE)) > 1000000) AS n_outliers FROM t)
SELECT CAST(n_outliers AS BIGINT) AS n_outliers, CASE WHEN n_outliers > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM c
