-- The 24 default checks for 2024-03-31 with the overall verdict (1 any FAIL, 2 any WARN, else 0).
WITH d AS (
  SELECT 'raw_ingest.vendor_a_orders' AS t, _load_date, count(*) AS n FROM wh_orders GROUP BY _load_date
  UNION ALL SELECT 'raw_ingest.vendor_b_transactions', _load_date, count(*) FROM wh_transactions GROUP BY _load_date
  UNION ALL SELECT 'raw_ingest.vendor_c_shipments', _load_date, count(*) FROM wh_shipments GROUP BY _load_date
  UNION ALL SELECT 'raw_ingest.customer_data', _load_date, count(*) FROM wh_customers GROUP BY _load_date),
tabs(t) AS (VALUES ('raw_ingest.vendor_a_orders'), ('raw_ingest.vendor_a_inventory'),
  ('raw_ingest.vendor_b_transactions'), ('raw_ingest.vendor_c_shipments'),
  ('raw_ingest.customer_data'), ('raw_ingest.product_catalog')),
rc AS (
  SELECT tabs.t,
         coalesce((SELECT sum(n) FROM d WHERE d.t = tabs.t AND d._load_date = DATE '2024-03-31'), 0) AS today,
         coalesce(CAST(round((SELECT avg(n) FROM d WHERE d.t = tabs.t
                   AND d._load_date >= DATE '2024-03-24' AND d._load_date < DATE '2024-03-31')) AS BIGINT), 0) AS baseline
  FROM tabs),
rcs AS (
  SELECT 'row_count:' || t AS check_name,
         CASE WHEN baseline = 0 AND today = 0 THEN 'WARN' WHEN baseline = 0 THEN 'PASS'
              WHEN abs(today - baseline) * 100 // baseline <= 20 THEN 'PASS'
              WHEN today = 0 THEN 'FAIL' ELSE 'WARN' END AS status
  FROM rc),
r(t, c, lim) AS (VALUES
  ('raw_ingest.vendor_a_orders', 'order_id', 0), ('raw_ingest.vendor_a_orders', 'customer_id', 0),
  ('raw_ingest.vendor_a_orders', 'order_date', 0), ('raw_ingest.vendor_a_orders', 'total_amount', 5),
  ('raw_ingest.vendor_b_transactions', 'transaction_id', 0), ('raw_ingest.vendor_b_transactions', 'amount', 0),
  ('raw_ingest.vendor_c_shipments', 'shipment_id', 0), ('raw_ingest.vendor_c_shipments', 'tracking_number', 10),
  ('raw_ingest.customer_data', 'email', 5)),
v AS (
  SELECT 'raw_ingest.vendor_a_orders' AS t, 'order_id' AS c, order_id AS value FROM wh_orders WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'raw_ingest.vendor_a_orders', 'customer_id', customer_id FROM wh_orders WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'raw_ingest.vendor_a_orders', 'order_date', order_date FROM wh_orders WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'raw_ingest.vendor_a_orders', 'total_amount', total_amount FROM wh_orders WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'raw_ingest.vendor_b_transactions', 'transaction_id', transaction_id FROM wh_transactions WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'raw_ingest.vendor_b_transactions', 'amount', amount FROM wh_transactions WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'raw_ingest.vendor_c_shipments', 'shipment_id', shipment_id FROM wh_shipments WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'raw_ingest.vendor_c_shipments', 'tracking_number', tracking_number FROM wh_shipments WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'raw_ingest.customer_data', 'email', email FROM wh_customers WHERE _load_date = DATE '2024-03-31'),
nc AS (SELECT t, c, count(*) AS n, count(*) FILTER (WHERE value IS NULL OR value = '') AS m FROM v GROUP BY t, c),
nrs AS (
  SELECT 'null_rate:' || r.t || '.' || r.c AS check_name,
         CASE WHEN coalesce(nc.n, 0) = 0 THEN 'PASS'
              WHEN floor(round(100.0 * nc.m / nc.n, 2)) > r.lim THEN 'FAIL' ELSE 'PASS' END AS status
  FROM r LEFT JOIN nc ON r.t = nc.t AND r.c = nc.c),
k AS (
  SELECT 'raw_ingest.vendor_a_orders.order_id' AS t, order_id AS key FROM wh_orders WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'raw_ingest.vendor_b_transactions.transaction_id', transaction_id FROM wh_transactions WHERE _load_date = DATE '2024-03-31'
  UNION ALL SELECT 'raw_ingest.vendor_c_shipments.shipment_id', shipment_id FROM wh_shipments WHERE _load_date = DATE '2024-03-31'),
kt(t) AS (VALUES ('raw_ingest.vendor_a_orders.order_id'), ('raw_ingest.vendor_b_transactions.transaction_id'),
  ('raw_ingest.vendor_c_shipments.shipment_id')),
g AS (SELECT t, key, count(*) AS n FROM k GROUP BY t, key),
dup AS (SELECT 'duplicates:' || kt.t AS check_name,
               CASE WHEN (SELECT count(*) FROM g WHERE g.t = kt.t AND g.n > 1) > 0 THEN 'WARN' ELSE 'PASS' END AS status
        FROM kt),
fr AS (
  SELECT 'freshness:raw_ingest.vendor_a_orders' AS check_name,
         CASE WHEN count(*) FILTER (WHERE _load_date = DATE '2024-03-31') > 0 THEN 'PASS' ELSE 'WARN' END AS status FROM wh_orders
  UNION ALL SELECT 'freshness:raw_ingest.vendor_b_transactions',
         CASE WHEN count(*) FILTER (WHERE _load_date = DATE '2024-03-31') > 0 THEN 'PASS' ELSE 'WARN' END FROM wh_transactions
  UNION ALL SELECT 'freshness:raw_ingest.vendor_c_shipments',
         CASE WHEN count(*) FILTER (WHERE _load_date = DATE '2024-03-31') > 0 THEN 'PASS' ELSE 'WARN' END FROM wh_shipments),
neg AS (SELECT regexp_replace(total_amount, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS v
        FROM wh_orders WHERE _load_date = DATE '2024-03-31'),
fut AS (SELECT regexp_replace(ship_date, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS v
        FROM wh_shipments WHERE _load_date = DATE '2024-03-31'),
outl AS (SELECT regexp_replace(amount, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS v
         FROM wh_transactions WHERE _load_date = DATE '2024-03-31'),
biz AS (
  SELECT 'biz_rule:negative_amounts' AS check_name,
         CASE WHEN count(*) FILTER (WHERE regexp_full_match(v, '[+-]?\d+(\.\d+)?') AND try_cast(v AS DOUBLE) < 0) > 0
              THEN 'WARN' ELSE 'PASS' END AS status FROM neg
  UNION ALL SELECT 'biz_rule:future_ship_dates',
         CASE WHEN count(*) FILTER (WHERE regexp_full_match(v, '\d{4}-\d{2}-\d{2}') AND try_cast(v AS DATE) > DATE '2024-03-31') > 0
              THEN 'WARN' ELSE 'PASS' END FROM fut
  UNION ALL SELECT 'biz_rule:amount_outliers',
         CASE WHEN count(*) FILTER (WHERE regexp_full_match(v, '[+-]?\d+(\.\d+)?') AND abs(try_cast(v AS DOUBLE)) > 1000000) > 0
              THEN 'WARN' ELSE 'PASS' END FROM outl),
allc AS (SELECT * FROM rcs UNION ALL SELECT * FROM nrs UNION ALL SELECT * FROM dup
         UNION ALL SELECT * FROM fr UNION ALL SELECT * FROM biz)
SELECT check_name, status,
       CAST(CASE WHEN max(CASE WHEN status = 'FAIL' THEN 1 ELSE 0 END) OVER () = 1 THEN 1
                 WHEN max(CASE WHEN status = 'WARN' THEN 1 ELSE 0 END) OVER () = 1 THEN 2 ELSE 0 END AS INTEGER) AS verdict
FROM allc
