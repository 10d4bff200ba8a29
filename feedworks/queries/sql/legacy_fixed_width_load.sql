-- Legacy fixed-width lines sliced by code point into seven trimmed fields.
WITH l AS (
  SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS line
  FROM drop_lines WHERE starts_with(regexp_extract(file_path, '[^/]*$'), 'legacy_orders_')),
k AS (SELECT * FROM l WHERE NOT regexp_full_match(line, '[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]*'))
SELECT regexp_extract(file_path, '[^/]*$') AS _source_file, line_no,
  nullif(regexp_replace(substr(line, 1, 10), '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '') AS order_id,
  nullif(regexp_replace(substr(line, 11, 20), '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '') AS customer_name,
  nullif(regexp_replace(substr(line, 31, 15), '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '') AS product_code,
  nullif(regexp_replace(substr(line, 46, 10), '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '') AS order_date,
  nullif(regexp_replace(substr(line, 56, 15), '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '') AS amount,
  nullif(regexp_replace(substr(line, 71, 10), '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '') AS status,
  nullif(regexp_replace(substr(line, 81, 100), '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '') AS notes
FROM k
