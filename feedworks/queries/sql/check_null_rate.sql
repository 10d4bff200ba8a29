-- NULL-or-empty percentage of today's rows for the default rules.
WITH r(table_name, column_name, limit_pct) AS (VALUES
  ('wh_orders', 'order_id', 0), ('wh_orders', 'customer_id', 0), ('wh_orders', 'order_date', 0),
  ('wh_orders', 'total_amount', 5), ('wh_transactions', 'transaction_id', 0),
  ('wh_transactions', 'amount', 0), ('wh_shipments', 'shipment_id', 0),
  ('wh_shipments', 'tracking_number', 10), ('wh_customers', 'email', 5)),
v AS (
  SELECT 'wh_orders' AS table_name, 'order_id' AS column_name, order_id AS value FROM wh_orders WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'wh_orders', 'customer_id', customer_id FROM wh_orders WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'wh_orders', 'order_date', order_date FROM wh_orders WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'wh_orders', 'total_amount', total_amount FROM wh_orders WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'wh_transactions', 'transaction_id', transaction_id FROM wh_transactions WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'wh_transactions', 'amount', amount FROM wh_transactions WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'wh_shipments', 'shipment_id', shipment_id FROM wh_shipments WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'wh_shipments', 'tracking_number', tracking_number FROM wh_shipments WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'wh_customers', 'email', email FROM wh_customers WHERE _load_date = DATE '2024-03-31'),
c AS (SELECT table_name, column_name, count(*) AS n,
             count(*) FILTER (WHERE value IS NULL OR value = '') AS m
      FROM v GROUP BY table_name, column_name),
p AS (SELECT r.table_name, r.column_name, r.limit_pct, coalesce(c.n, 0) AS n,
             CASE WHEN c.n > 0 THEN round(100.0 * c.m / c.n, 2) END AS null_pct
      FROM r LEFT JOIN c ON r.table_name = c.table_name AND r.column_name = c.column_name)
SELECT table_name, column_name, CAST(null_pct AS DOUBLE) AS null_pct, CAST(limit_pct AS INTEGER) AS limit_pct,
       CASE WHEN n = 0 THEN 'PASS' WHEN floor(null_pct) > limit_pct THEN 'FAIL' ELSE 'PASS' END AS status
FROM p
