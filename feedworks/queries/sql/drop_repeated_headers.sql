-- CSV lines other than later copies of their file's first line (BOM and CR removed).
WITH c AS (
  SELECT file_path, line_no,
         regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS l
  FROM drop_lines WHERE file_path LIKE '%.csv'),
h AS (SELECT file_path, l AS hdr FROM c WHERE line_no = 1)
SELECT c.file_path, c.line_no
FROM c LEFT JOIN h ON c.file_path = h.file_path
WHERE c.line_no = 1 OR h.hdr IS NULL OR c.l <> h.hdr
