-- Rows of other batches, of the latest batch, and in total, for the orders table.
WITH b AS (SELECT max(_batch_id) AS batch_id FROM wh_orders)
SELECT 'wh_orders' AS table_name, b.batch_id,
       count(*) FILTER (WHERE o._batch_id <> b.batch_id) AS rows_before,
       count(*) FILTER (WHERE o._batch_id = b.batch_id) AS rows_loaded,
       count(*) AS rows_after
FROM wh_orders o, b GROUP BY b.batch_id
