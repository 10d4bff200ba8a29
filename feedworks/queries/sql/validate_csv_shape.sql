-- Per CSV file: header width, BAD_HEADER / RAGGED / OK, rows whose quote-aware field count
-- differs from the header's, and the first such line.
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
b AS (
  SELECT c.file_path,
         count(*) FILTER (WHERE c.n <> h.header_cols) AS n_bad,
         min(c.line_no) FILTER (WHERE c.n <> h.header_cols) AS first_bad
  FROM c JOIN h ON c.file_path = h.file_path
  WHERE c.line_no > 1 AND NOT c.blank
  GROUP BY c.file_path),
f AS (
  SELECT DISTINCT file_path,
         CASE WHEN starts_with(regexp_extract(file_path, '[^/]*$'), 'vendor-a_orders_') THEN 15
              WHEN starts_with(regexp_extract(file_path, '[^/]*$'), 'customer_update_') THEN 16
              WHEN starts_with(regexp_extract(file_path, '[^/]*$'), 'vendor-c_shipments_') THEN 12
         END AS width
  FROM l)
SELECT f.file_path, CAST(h.header_cols AS INTEGER) AS header_cols,
       CASE WHEN f.width IS NOT NULL AND f.width <> h.header_cols THEN 'BAD_HEADER'
            WHEN coalesce(b.n_bad, 0) > 0 THEN 'RAGGED' ELSE 'OK' END AS status,
       coalesce(b.n_bad, 0) AS n_bad_rows, b.first_bad AS first_bad_line
FROM f LEFT JOIN h ON f.file_path = h.file_path LEFT JOIN b ON f.file_path = b.file_path
