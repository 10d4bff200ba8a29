-- Order ids loaded on two or more rows over the whole history.
SELECT order_id, count(*) AS n_rows, count(DISTINCT _load_date) AS n_load_dates,
       min(_load_date) AS first_load, max(_load_date) AS last_load
FROM wh_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
