-- Today's numeric order totals below zero, and totals that are not numbers.
WITH t AS (
  SELECT total_amount AS raw,
         regexp_replace(total_amount, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS v
  FROM wh_orders WHERE _load_date = DATE '2024-03-31'),
c AS (SELECT count(*) FILTER (WHERE regexp_full_match(v, '[+-]?\d+(\.\d+)?') AND try_cast(v AS DOUBLE) < 0) AS n_negative,
             count(*) FILTER (WHERE raw IS NOT NULL AND raw <> '' AND NOT regexp_full_match(v, '[+-]?\d+(\.\d+)?'))
               AS n_uncastable
      FROM t)
SELECT CAST(n_negative AS BIGINT) AS n_negative, CAST(n_uncastable AS BIGINT) AS n_uncastable,
       CASE WHEN n_negative > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM c
