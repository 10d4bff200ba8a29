-- Per load date: all shipments and those whose order reference matches no loaded order id.
SELECT s._load_date, count(*) AS n_shipments,
       count(*) FILTER (WHERE s.order_reference IS NOT NULL
                        AND s.order_reference NOT IN (SELECT order_id FROM wh_orders WHERE order_id IS NOT NULL))
         AS n_orphans
FROM wh_shipments s GROUP BY s._load_date
