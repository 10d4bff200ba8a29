-- Volume, runs, top errors, quality tallies and storage for 2024-02 as (section, metric, value).
WITH p AS (
  SELECT try_strptime(substr(line, 2, 19), '%Y-%m-%d %H:%M:%S') AS ts,
         regexp_extract(line, '^\[[^\]]*\] \[([^\]]+)\]', 1) AS level,
         CASE WHEN regexp_matches(line, '^\[[^\]]*\] \[[^\]]+\] \[[^\] ]+:\d+\] ')
              THEN regexp_replace(line, '^\[[^\]]*\] \[[^\]]+\] \[[^\] ]+:\d+\] ', '')
              ELSE regexp_replace(line, '^\[[^\]]*\] \[[^\]]+\] ', '') END AS message
  FROM etl_log_lines
  WHERE starts_with(regexp_extract(log_file, '[^/]*$'), 'pipeline_')
    AND regexp_full_match(line, '\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] \[[^\]]+\] (?s:.*)')),
s AS (SELECT DISTINCT regexp_extract(message, '^Starting ETL Pipeline: (\S+)', 1) AS run_id FROM p
      WHERE ts >= TIMESTAMP '2024-02-01' AND ts < TIMESTAMP '2024-03-01'
        AND regexp_matches(message, '^Starting ETL Pipeline: \S+')),
f AS (SELECT DISTINCT regexp_extract(message, '^ETL (\S+) FAILED', 1) AS run_id FROM p
      WHERE ts IS NOT NULL AND regexp_matches(message, '^ETL \S+ FAILED')),
c AS (SELECT count(*) AS started, count(*) FILTER (WHERE run_id IN (SELECT run_id FROM f)) AS failed FROM s),
e AS (SELECT message, count(*) AS n FROM p
      WHERE level = 'ERROR' AND ts >= TIMESTAMP '2024-02-01' AND ts < TIMESTAMP '2024-03-01'
      GROUP BY message ORDER BY n DESC, message LIMIT 20),
r AS (
  SELECT regexp_extract(line, '^\[[^\]]*\] \[([A-Z]+)\]', 1) AS status,
         try_strptime(substr(line, 2, 19), '%Y-%m-%d %H:%M:%S') AS ts
  FROM etl_log_lines
  WHERE starts_with(regexp_extract(log_file, '[^/]*$'), 'dq_report_')
    AND regexp_full_match(line, '\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] \[(PASS|WARN|FAIL)\] (?s:.*)')),
st(status) AS (VALUES ('PASS'), ('WARN'), ('FAIL')),
z AS (SELECT coalesce(zone, 'NULL') AS zone, count(*) AS n_files, coalesce(sum(size_bytes), 0) AS total_bytes
      FROM file_listing GROUP BY zone)
SELECT 'volume' AS section, 'raw_ingest.vendor_a_orders' AS metric, count(*) AS value FROM wh_orders
  WHERE _load_date >= DATE '2024-02-01' AND _load_date < DATE '2024-03-01'
UNION ALL SELECT 'volume', 'raw_ingest.vendor_a_inventory', 0
UNION ALL SELECT 'volume', 'raw_ingest.vendor_b_transactions', count(*) FROM wh_transactions
  WHERE _load_date >= DATE '2024-02-01' AND _load_date < DATE '2024-03-01'
UNION ALL SELECT 'volume', 'raw_ingest.vendor_c_shipments', count(*) FROM wh_shipments
  WHERE _load_date >= DATE '2024-02-01' AND _load_date < DATE '2024-03-01'
UNION ALL SELECT 'volume', 'raw_ingest.customer_data', count(*) FROM wh_customers
  WHERE _load_date >= DATE '2024-02-01' AND _load_date < DATE '2024-03-01'
UNION ALL SELECT 'volume', 'raw_ingest.product_catalog', 0
UNION ALL SELECT 'runs', 'started', started FROM c
UNION ALL SELECT 'runs', 'failed', failed FROM c
UNION ALL SELECT 'runs', 'succeeded', started - failed FROM c
UNION ALL SELECT 'runs', 'success_pct', (started - failed) * 100 // started FROM c WHERE started > 0
UNION ALL SELECT 'errors', message, n FROM e
UNION ALL SELECT 'quality', st.status, count(r.status) FROM st LEFT JOIN r ON r.status = st.status
  AND r.ts >= TIMESTAMP '2024-02-01' AND r.ts < TIMESTAMP '2024-03-01' GROUP BY st.status
UNION ALL SELECT 'storage', zone || '.files', n_files FROM z
UNION ALL SELECT 'storage', zone || '.bytes', total_bytes FROM z
