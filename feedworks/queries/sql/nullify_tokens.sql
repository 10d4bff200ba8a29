-- Whole-cell null tokens (trimmed, any case) become NULL.
WITH v AS (
  SELECT DISTINCT column_name, value FROM (
    SELECT 'customer_name' AS column_name, customer_name AS value FROM wh_orders
    UNION ALL SELECT 'order_date', order_date FROM wh_orders
    UNION ALL SELECT 'payment_method', payment_method FROM wh_orders))
SELECT column_name, value,
       CASE WHEN lower(regexp_replace(value, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'))
                 IN ('null', 'n/a', 'none', 'nil') THEN NULL ELSE value END AS result
FROM v
