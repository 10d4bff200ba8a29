-- Newest row per business key of the four loaded tables, with the number of all its rows.
WITH a AS (
  SELECT 'wh_orders' AS table_name, order_id AS k, status, _load_date AS d, _batch_id AS b, _source_file AS f,
         [order_id, customer_id, customer_name, email, phone, product_code, quantity, unit_price, total_amount,
          order_date, ship_date, status, payment_method, shipping_address, notes] AS r FROM wh_orders
  UNION ALL
  SELECT 'wh_transactions', transaction_id, status, _load_date, _batch_id, _source_file,
         [transaction_id, account_id, transaction_type, amount, currency, "timestamp", merchant_name, category, status,
          reference_number] FROM wh_transactions
  UNION ALL
  SELECT 'wh_shipments', shipment_id, status, _load_date, _batch_id, _source_file,
         [shipment_id, order_reference, tracking_number, carrier, ship_date, delivery_date, origin_warehouse,
          destination_address, weight_lbs, dimensions, status, special_instructions] FROM wh_shipments
  UNION ALL
  SELECT 'wh_customers', customer_id, segment, _load_date, _batch_id, _source_file,
         [customer_id, first_name, last_name, email, phone, company, address, city, state, zip, country, created_date,
          last_order_date, total_orders, lifetime_value, segment] FROM wh_customers),
keyed AS (
  SELECT *, translate(trim(k, ' ' || chr(9) || chr(10) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS record_key,
         list_transform(r, lambda x: CASE WHEN x IS NULL THEN '' ELSE '!' || x END) AS o
  FROM a),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY table_name, record_key) AS n,
         row_number() OVER (PARTITION BY table_name, record_key ORDER BY d DESC, b DESC, f DESC, o DESC) AS place
  FROM keyed
  WHERE record_key <> '' AND trim(upper(record_key)) NOT IN ('NULL', 'N/A', 'NONE', 'NIL'))
SELECT table_name, record_key, n AS n_rows, d AS load_date, b AS batch_id, f AS source_file, status
FROM ranked WHERE place = 1
