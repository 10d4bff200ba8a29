-- Target table of each listed file by the first matching base-name prefix.
WITH b AS (SELECT path, regexp_extract(path, '[^/]*$') AS name FROM file_listing),
t AS (
  SELECT path,
         CASE WHEN starts_with(name, 'vendor-a_orders') THEN 'raw_ingest.vendor_a_orders'
              WHEN starts_with(name, 'vendor-a_inventory') THEN 'raw_ingest.vendor_a_inventory'
              WHEN starts_with(name, 'vendor-b_transactions') THEN 'raw_ingest.vendor_b_transactions'
              WHEN starts_with(name, 'vendor-c_shipments') THEN 'raw_ingest.vendor_c_shipments'
              WHEN starts_with(name, 'customer_') THEN 'raw_ingest.customer_data'
              WHEN starts_with(name, 'product_') THEN 'raw_ingest.product_catalog'
         END AS target_table
  FROM b)
SELECT path, target_table, target_table IS NOT NULL AS routed FROM t
