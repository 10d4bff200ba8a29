-- Distinct key values (NULL as one) in more than one of today's rows.
WITH k AS (
  SELECT 'wh_orders' AS table_name, order_id AS key FROM wh_orders WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'wh_transactions', transaction_id FROM wh_transactions WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'wh_shipments', shipment_id FROM wh_shipments WHERE _load_date = DATE '2024-03-31'),
g AS (SELECT table_name, key, count(*) AS n FROM k GROUP BY table_name, key),
t(table_name) AS (VALUES ('wh_orders'), ('wh_transactions'), ('wh_shipments')),
d AS (SELECT t.table_name, (SELECT count(*) FROM g WHERE g.table_name = t.table_name AND g.n > 1)
               AS dup_keys FROM t)
SELECT table_name, CAST(dup_keys AS BIGINT) AS dup_keys,
       CASE WHEN dup_keys > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM d
