-- Today's rows against the rounded mean of the previous seven load dates that have rows.
WITH d AS (
  SELECT 'wh_orders' AS table_name, _load_date, count(*) AS n FROM wh_orders GROUP BY _load_date
  UNION ALL SELECT 'wh_transactions', _load_date, count(*) FROM wh_transactions GROUP BY _load_date
  UNION ALL SELECT 'wh_shipments', _load_date, count(*) FROM wh_shipments GROUP BY _load_date
  UNION ALL SELECT 'wh_customers', _load_date, count(*) FROM wh_customers GROUP BY _load_date),
t(table_name) AS (VALUES ('wh_orders'), ('wh_transactions'), ('wh_shipments'), ('wh_customers')),
a AS (
  SELECT t.table_name,
         coalesce((SELECT sum(n) FROM d WHERE d.table_name = t.table_name
                   AND d._load_date = DATE '2024-03-31'), 0) AS today,
         coalesce(CAST(round((SELECT avg(n) FROM d WHERE d.table_name = t.table_name
                   AND d._load_date >= DATE '2024-03-24' AND d._load_date < DATE '2024-03-31'))
                   AS BIGINT), 0) AS baseline
  FROM t),
v AS (SELECT table_name, CAST(today AS BIGINT) AS today, baseline,
             CASE WHEN baseline > 0 THEN CAST(abs(today - baseline) * 100 // baseline AS BIGINT) END
               AS deviation FROM a)
SELECT table_name, today, baseline, deviation,
       CASE WHEN baseline = 0 AND today = 0 THEN 'WARN'
            WHEN baseline = 0 THEN 'PASS'
            WHEN deviation <= 20 THEN 'PASS'
            WHEN today = 0 THEN 'FAIL' ELSE 'WARN' END AS status
FROM v
