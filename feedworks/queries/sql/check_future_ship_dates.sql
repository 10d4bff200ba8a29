-- Today's shipments whose ISO ship date lies after 2024-03-31.
WITH t AS (
  SELECT regexp_replace(ship_date, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS v
  FROM wh_shipments WHERE _load_date = DATE '2024-03-31'),
c AS (SELECT count(*) FILTER (WHERE regexp_full_match(v, '\d{4}-\d{2}-\d{2}')
                              AND try_cast(v AS DATE) > DATE '2024-03-31') AS n_future FROM t)
SELECT CAST(n_future AS BIGINT) AS n_future, CASE WHEN n_future > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM c
