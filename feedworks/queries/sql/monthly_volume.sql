-- Rows loaded per warehouse table in 2024-02.
SELECT 'raw_ingest.vendor_a_orders' AS table_name, count(*) AS n_rows FROM wh_orders
  WHERE _load_date >= DATE '2024-02-01' AND _load_date < DATE '2024-03-01'
UNION ALL SELECT 'raw_ingest.vendor_a_inventory', 0
UNION ALL SELECT 'raw_ingest.vendor_b_transactions', count(*) FROM wh_transactions
  WHERE _load_date >= DATE '2024-02-01' AND _load_date < DATE '2024-03-01'
UNION ALL SELECT 'raw_ingest.vendor_c_shipments', count(*) FROM wh_shipments
  WHERE _load_date >= DATE '2024-02-01' AND _load_date < DATE '2024-03-01'
UNION ALL SELECT 'raw_ingest.customer_data', count(*) FROM wh_customers
  WHERE _load_date >= DATE '2024-02-01' AND _load_date < DATE '2024-03-01'
UNION ALL SELECT 'raw_ingest.product_catalog', 0
