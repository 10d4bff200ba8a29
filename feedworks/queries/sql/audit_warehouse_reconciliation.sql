-- Rows recorded by load runs against rows in the warehouse, per table, batch and file.
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, source_file ORDER BY ended_at DESC, step DESC) AS place
  FROM load_audit),
a AS (
  SELECT table_name, run_id AS batch_id, regexp_extract(source_file, '[^/]*$') AS file_name,
         CAST(sum(CASE WHEN status IN ('LOADED', 'RELOADED', 'EMPTY') THEN n_rows ELSE 0 END) AS BIGINT) AS recorded
  FROM l WHERE place = 1 AND table_name IN ('raw_ingest.vendor_a_orders', 'raw_ingest.vendor_b_transactions',
                                            'raw_ingest.vendor_c_shipments', 'raw_ingest.customer_data')
  GROUP BY ALL),
w AS (
  SELECT 'raw_ingest.vendor_a_orders' AS table_name, _batch_id, _source_file FROM wh_orders
  UNION ALL SELECT 'raw_ingest.vendor_b_transactions', _batch_id, _source_file FROM wh_transactions
  UNION ALL SELECT 'raw_ingest.vendor_c_shipments', _batch_id, _source_file FROM wh_shipments
  UNION ALL SELECT 'raw_ingest.customer_data', _batch_id, _source_file FROM wh_customers),
h AS (SELECT table_name, _batch_id AS batch_id, _source_file AS file_name, count(*) AS n FROM w GROUP BY ALL)
SELECT table_name, batch_id, file_name, recorded, coalesce(n, 0) AS held,
       CASE WHEN recorded IS NULL THEN 'UNAUDITED' WHEN recorded = coalesce(n, 0) THEN 'MATCH'
            WHEN recorded > coalesce(n, 0) THEN 'MISSING' ELSE 'SURPLUS' END AS verdict
FROM a FULL JOIN h USING (table_name, batch_id, file_name)
