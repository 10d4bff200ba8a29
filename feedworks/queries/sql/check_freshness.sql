-- Whether each table has rows for 2024-03-31, else its latest load date or never.
WITH a AS (
  SELECT 'wh_orders' AS table_name, count(*) FILTER (WHERE _load_date = DATE '2024-03-31') AS today,
         max(_load_date) AS last_load FROM wh_orders
  UNION ALL SELECT 'wh_transactions', count(*) FILTER (WHERE _load_date = DATE '2024-03-31'),
         max(_load_date) FROM wh_transactions
  UNION ALL SELECT 'wh_shipments', count(*) FILTER (WHERE _load_date = DATE '2024-03-31'),
         max(_load_date) FROM wh_shipments)
SELECT table_name, CASE WHEN today > 0 THEN 'PASS' ELSE 'WARN' END AS status, last_load,
       CASE WHEN today > 0 THEN NULL WHEN last_load IS NULL THEN 'never'
            ELSE strftime(last_load, '%Y-%m-%d') END AS details
FROM a
