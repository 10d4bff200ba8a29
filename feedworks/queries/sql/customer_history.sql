-- Every version of every customer: when it held and which columns changed.
WITH day AS (
  SELECT *, translate(trim(customer_id, ' ' || chr(9) || chr(10) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS k FROM wh_customers
  WHERE k <> '' AND trim(upper(k)) NOT IN ('NULL', 'N/A', 'NONE', 'NIL')
  QUALIFY row_number() OVER (PARTITION BY k, _load_date ORDER BY _batch_id DESC, _source_file DESC,
          list_transform([customer_id, first_name, last_name, email, phone, company, address, city, state, zip, country, created_date,
          last_order_date, total_orders, lifetime_value, segment],
          lambda x: CASE WHEN x IS NULL THEN '' ELSE '!' || x END) DESC) = 1),
compared AS (
  SELECT k, _load_date AS d, row_number() OVER w AS place,
         concat_ws(',',
              CASE WHEN first_name IS DISTINCT FROM lag(first_name) OVER w THEN 'first_name' END,
              CASE WHEN last_name IS DISTINCT FROM lag(last_name) OVER w THEN 'last_name' END,
              CASE WHEN email IS DISTINCT FROM lag(email) OVER w THEN 'email' END,
              CASE WHEN phone IS DISTINCT FROM lag(phone) OVER w THEN 'phone' END,
              CASE WHEN company IS DISTINCT FROM lag(company) OVER w THEN 'company' END,
              CASE WHEN address IS DISTINCT FROM lag(address) OVER w THEN 'address' END,
              CASE WHEN city IS DISTINCT FROM lag(city) OVER w THEN 'city' END,
              CASE WHEN state IS DISTINCT FROM lag(state) OVER w THEN 'state' END,
              CASE WHEN zip IS DISTINCT FROM lag(zip) OVER w THEN 'zip' END,
              CASE WHEN country IS DISTINCT FROM lag(country) OVER w THEN 'country' END,
              CASE WHEN created_date IS DISTINCT FROM lag(created_date) OVER w THEN 'created_date' END,
              CASE WHEN last_order_date IS DISTINCT FROM lag(last_order_date) OVER w THEN 'last_order_date' END,
              CASE WHEN total_orders IS DISTINCT FROM lag(total_orders) OVER w THEN 'total_orders' END,
              CASE WHEN lifetime_value IS DISTINCT FROM lag(lifetime_value) OVER w THEN 'lifetime_value' END,
              CASE WHEN segment IS DISTINCT FROM lag(segment) OVER w THEN 'segment' END) AS changed
  FROM day WINDOW w AS (PARTITION BY k ORDER BY _load_date))
SELECT k AS customer_key, row_number() OVER v AS version, d AS valid_from, lead(d) OVER v AS valid_to,
       CASE WHEN place > 1 THEN changed END AS changed
FROM compared WHERE place = 1 OR changed <> ''
WINDOW v AS (PARTITION BY k ORDER BY d)
