-- Distinct text values with surrounding spaces, tabs, CR and LF removed.
WITH v AS (
  SELECT DISTINCT column_name, value FROM (
    SELECT 'customer_id' AS column_name, customer_id AS value FROM wh_orders
    UNION ALL SELECT 'customer_name', customer_name FROM wh_orders
    UNION ALL SELECT 'status', status FROM wh_orders))
SELECT column_name, value, trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS trimmed
FROM v
