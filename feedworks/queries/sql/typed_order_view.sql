-- Loaded orders with business types; text that does not cast gives NULL.
WITH t AS (
  SELECT trim(order_id, ' ' || chr(9) || chr(13) || chr(10)) AS order_id,
         trim(customer_id, ' ' || chr(9) || chr(13) || chr(10)) AS customer_id,
         trim(quantity, ' ' || chr(9) || chr(13) || chr(10)) AS q,
         trim(unit_price, ' ' || chr(9) || chr(13) || chr(10)) AS u,
         trim(total_amount, ' ' || chr(9) || chr(13) || chr(10)) AS a,
         trim(order_date, ' ' || chr(9) || chr(13) || chr(10)) AS od,
         trim(ship_date, ' ' || chr(9) || chr(13) || chr(10)) AS sd,
         trim(status, ' ' || chr(9) || chr(13) || chr(10)) AS status, _load_date
  FROM wh_orders)
SELECT order_id, customer_id,
       CASE WHEN regexp_full_match(q, '[+-]?\d+') THEN try_cast(q AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(u, '-?\d+(\.\d{1,2})?') THEN try_cast(u AS DECIMAL(18, 2)) END AS unit_price,
       CASE WHEN regexp_full_match(a, '-?\d+(\.\d{1,2})?') THEN try_cast(a AS DECIMAL(18, 2)) END AS total_amount,
       CASE WHEN regexp_full_match(od, '\d{4}-\d{2}-\d{2}') THEN try_cast(od AS DATE) END AS order_date,
       CASE WHEN regexp_full_match(sd, '\d{4}-\d{2}-\d{2}') THEN try_cast(sd AS DATE) END AS ship_date,
       status, _load_date
FROM t
