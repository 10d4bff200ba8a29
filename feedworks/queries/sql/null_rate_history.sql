-- The null-rate verdict of every default rule for every date of 2024-01-01 .. 2024-03-31.
WITH r(table_name, column_name, limit_pct) AS (VALUES
  ('wh_orders', 'order_id', 0), ('wh_orders', 'customer_id', 0), ('wh_orders', 'order_date', 0),
  ('wh_orders', 'total_amount', 5), ('wh_transactions', 'transaction_id', 0),
  ('wh_transactions', 'amount', 0), ('wh_shipments', 'shipment_id', 0),
  ('wh_shipments', 'tracking_number', 10), ('wh_customers', 'email', 5)),
v AS (
  SELECT 'wh_orders' AS table_name, 'order_id' AS column_name, _load_date, order_id AS value FROM wh_orders
  UNION ALL SELECT 'wh_orders', 'customer_id', _load_date, customer_id FROM wh_orders
  UNION ALL SELECT 'wh_orders', 'order_date', _load_date, order_date FROM wh_orders
  UNION ALL SELECT 'wh_orders', 'total_amount', _load_date, total_amount FROM wh_orders
  UNION ALL SELECT 'wh_transactions', 'transaction_id', _load_date, transaction_id FROM wh_transactions
  UNION ALL SELECT 'wh_transactions', 'amount', _load_date, amount FROM wh_transactions
  UNION ALL SELECT 'wh_shipments', 'shipment_id', _load_date, shipment_id FROM wh_shipments
  UNION ALL SELECT 'wh_shipments', 'tracking_number', _load_date, tracking_number FROM wh_shipments
  UNION ALL SELECT 'wh_customers', 'email', _load_date, email FROM wh_customers),
c AS (SELECT table_name, column_name, _load_date, count(*) AS n,
             count(*) FILTER (WHERE value IS NULL OR value = '') AS m
      FROM v GROUP BY ALL),
g AS (SELECT r.*, CAST(day AS DATE) AS check_date
      FROM r, generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) s(day)),
p AS (SELECT g.table_name, g.column_name, g.check_date, g.limit_pct, coalesce(c.n, 0) AS n,
             CASE WHEN c.n > 0 THEN round(100.0 * c.m / c.n, 2) END AS null_pct
      FROM g LEFT JOIN c ON g.table_name = c.table_name AND g.column_name = c.column_name
                         AND g.check_date = c._load_date)
SELECT table_name, column_name, check_date, CAST(null_pct AS DOUBLE) AS null_pct,
       CASE WHEN n = 0 THEN 'PASS' WHEN floor(null_pct) > limit_pct THEN 'FAIL' ELSE 'PASS' END AS status
FROM p
