-- Legacy fixed-width lines: id, amount and notes (commas kept).
WITH l AS (
  SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS line
  FROM drop_lines WHERE starts_with(regexp_extract(file_path, '[^/]*$'), 'legacy_orders_'))
SELECT file_path, line_no,
  nullif(regexp_replace(substr(line, 1, 10), '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '') AS order_id,
  nullif(regexp_replace(substr(line, 56, 15), '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '') AS amount,
  nullif(regexp_replace(substr(line, 81, 100), '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '') AS notes
FROM l WHERE NOT regexp_full_match(line, '[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]*')
