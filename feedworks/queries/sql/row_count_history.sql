-- The row-count verdict of every table for every date of 2024-01-01 .. 2024-03-31.
WITH d AS (
  SELECT 'wh_orders' AS table_name, _load_date, count(*) AS n FROM wh_orders GROUP BY _load_date
  UNION ALL SELECT 'wh_transactions', _load_date, count(*) FROM wh_transactions GROUP BY _load_date
  UNION ALL SELECT 'wh_shipments', _load_date, count(*) FROM wh_shipments GROUP BY _load_date
  UNION ALL SELECT 'wh_customers', _load_date, count(*) FROM wh_customers GROUP BY _load_date),
t(table_name) AS (VALUES ('wh_orders'), ('wh_transactions'), ('wh_shipments'), ('wh_customers')),
g AS (SELECT table_name, CAST(day AS DATE) AS check_date
      FROM t, generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) s(day)),
a AS (
  SELECT g.table_name, g.check_date,
         coalesce((SELECT sum(n) FROM d WHERE d.table_name = g.table_name
                   AND d._load_date = g.check_date), 0) AS today,
         coalesce(CAST(round((SELECT avg(n) FROM d WHERE d.table_name = g.table_name
                   AND d._load_date >= g.check_date - 7 AND d._load_date < g.check_date))
                   AS BIGINT), 0) AS baseline
  FROM g),
v AS (SELECT table_name, check_date, CAST(today AS BIGINT) AS today, baseline,
             CASE WHEN baseline > 0 THEN CAST(abs(today - baseline) * 100 // baseline AS BIGINT) END
               AS deviation FROM a)
SELECT table_name, check_date, today, baseline, deviation,
       CASE WHEN baseline = 0 AND today = 0 THEN 'WARN'
            WHEN baseline = 0 THEN 'PASS'
            WHEN deviation <= 20 THEN 'PASS'
            WHEN today = 0 THEN 'FAIL' ELSE 'WARN' END AS status
FROM v
