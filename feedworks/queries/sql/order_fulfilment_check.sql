-- Shipments of every current order, and orders whose status they contradict.
WITH v AS (SELECT ship_date AS value FROM wh_shipments UNION SELECT delivery_date FROM wh_shipments),
p AS (
  SELECT value,
    CASE WHEN regexp_full_match(value, '\d{1,2}-[A-Za-z]{3}-\d{4}') THEN try_cast(
      regexp_extract(value, '(\d{4})$', 1) || '-' ||
      lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                              lower(regexp_extract(value, '-([A-Za-z]{3})-', 1))) AS VARCHAR), 2, '0')
      || '-' || lpad(regexp_extract(value, '^(\d{1,2})', 1), 2, '0') AS DATE) END AS f1,
    CASE WHEN regexp_full_match(value, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(
      regexp_extract(value, '(\d{4})$', 1) || '-' || lpad(regexp_extract(value, '^(\d{1,2})', 1), 2, '0')
      || '-' || lpad(regexp_extract(value, '/(\d{1,2})/', 1), 2, '0') AS DATE) END AS f2,
    CASE WHEN regexp_full_match(value, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(
      regexp_extract(value, '(\d{4})$', 1) || '-' || lpad(regexp_extract(value, '/(\d{1,2})/', 1), 2, '0')
      || '-' || lpad(regexp_extract(value, '^(\d{1,2})', 1), 2, '0') AS DATE) END AS f3,
    CASE WHEN regexp_full_match(value, '\d{1,2}-\d{1,2}-\d{4}') THEN try_cast(
      regexp_extract(value, '(\d{4})$', 1) || '-' || lpad(regexp_extract(value, '^(\d{1,2})', 1), 2, '0')
      || '-' || lpad(regexp_extract(value, '-(\d{1,2})-', 1), 2, '0') AS DATE) END AS f4
  FROM v),
dates AS (SELECT value, coalesce(f1, f2, f3, f4, CASE WHEN regexp_full_match(value, '\d{4}-\d{2}-\d{2}')
                                                 THEN try_cast(value AS DATE) END) AS d FROM p),
o AS (
  SELECT *, translate(trim(order_id, ' ' || chr(9) || chr(10) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS k FROM wh_orders
  WHERE k <> '' AND trim(upper(k)) NOT IN ('NULL', 'N/A', 'NONE', 'NIL')
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY _load_date DESC, _batch_id DESC, _source_file DESC,
          list_transform([order_id, customer_id, customer_name, email, phone, product_code, quantity, unit_price, total_amount,
          order_date, ship_date, status, payment_method, shipping_address, notes],
          lambda x: CASE WHEN x IS NULL THEN '' ELSE '!' || x END) DESC) = 1),
s AS (
  SELECT *, translate(trim(shipment_id, ' ' || chr(9) || chr(10) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS k FROM wh_shipments
  WHERE k <> '' AND trim(upper(k)) NOT IN ('NULL', 'N/A', 'NONE', 'NIL')
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY _load_date DESC, _batch_id DESC, _source_file DESC,
          list_transform([shipment_id, order_reference, tracking_number, carrier, ship_date, delivery_date, origin_warehouse,
          destination_address, weight_lbs, dimensions, status, special_instructions],
          lambda x: CASE WHEN x IS NULL THEN '' ELSE '!' || x END) DESC) = 1),
sent AS (
  SELECT translate(trim(order_reference, ' ' || chr(9) || chr(10) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS r, count(*) AS n, min(a.d) AS first_shipped,
         max(b.d) AS last_delivered,
         count(*) FILTER (lower(trim(s.status, ' ' || chr(9) || chr(10) || chr(13))) = 'delivered') AS arrived
  FROM s LEFT JOIN dates a ON a.value = s.ship_date LEFT JOIN dates b ON b.value = s.delivery_date GROUP BY r),
j AS (SELECT o.k AS order_key, lower(trim(o.status, ' ' || chr(9) || chr(10) || chr(13))) AS state, sent.*
      FROM o LEFT JOIN sent ON sent.r = o.k)
SELECT order_key, coalesce(n, 0) AS n_shipments, first_shipped, last_delivered,
       CASE WHEN state IN ('shipped', 'delivered') AND n IS NULL THEN 'NOT_SHIPPED'
            WHEN state = 'cancelled' AND n > 0 THEN 'CANCELLED_SHIPPED'
            WHEN state = 'delivered' AND arrived = 0 THEN 'NOT_DELIVERED' ELSE 'OK' END AS finding
FROM j
