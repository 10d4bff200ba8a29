-- Every CSV line accepted or quarantined by its file's verdict (UNROUTED, BAD_HEADER, RAGGED).
WITH l AS (
  SELECT file_path, line_no,
         CASE WHEN line_no = 1
              THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(line, '\r$', '') END AS line
  FROM drop_lines WHERE file_path LIKE '%.csv'),
c AS (
  SELECT file_path, line_no,
         1 + length(regexp_replace(line, '"[^"]*("|$)', '', 'g'))
           - length(replace(regexp_replace(line, '"[^"]*("|$)', '', 'g'), ',', '')) AS n,
         regexp_full_match(line, '[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]*') AS blank
  FROM l),
h AS (SELECT file_path, n AS header_cols FROM c WHERE line_no = 1),
b AS (SELECT c.file_path, count(*) FILTER (WHERE c.n <> h.header_cols) AS n_bad
      FROM c JOIN h ON c.file_path = h.file_path WHERE c.line_no > 1 AND NOT c.blank
      GROUP BY c.file_path),
f AS (
  SELECT DISTINCT file_path, regexp_extract(file_path, '[^/]*$') AS name FROM l),
v AS (
  SELECT f.file_path,
         CASE WHEN NOT (starts_with(name, 'vendor-a_orders') OR starts_with(name, 'vendor-a_inventory')
                        OR starts_with(name, 'vendor-b_transactions') OR starts_with(name, 'vendor-c_shipments')
                        OR starts_with(name, 'customer_') OR starts_with(name, 'product_')) THEN 'UNROUTED'
              WHEN (starts_with(name, 'vendor-a_orders_') AND h.header_cols <> 15)
                OR (starts_with(name, 'customer_update_') AND h.header_cols <> 16)
                OR (starts_with(name, 'vendor-c_shipments_') AND h.header_cols <> 12) THEN 'BAD_HEADER'
              WHEN coalesce(b.n_bad, 0) > 0 THEN 'RAGGED' ELSE 'OK' END AS status
  FROM f LEFT JOIN h ON f.file_path = h.file_path LEFT JOIN b ON f.file_path = b.file_path)
SELECT d.file_path, d.line_no, v.status = 'OK' AS accepted,
       CASE WHEN v.status <> 'OK' THEN v.status END AS reason
FROM drop_lines d JOIN v ON d.file_path = v.file_path
