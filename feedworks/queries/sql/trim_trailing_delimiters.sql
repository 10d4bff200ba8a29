-- Surplus trailing commas beyond the declared width removed when outside quotes.
WITH l AS (
  SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS line,
         CASE WHEN regexp_extract(file_path, '[^/]*$') LIKE 'vendor-a\_orders\_%' ESCAPE '\' THEN 15
              WHEN regexp_extract(file_path, '[^/]*$') LIKE 'customer\_update\_%' ESCAPE '\' THEN 16
              WHEN regexp_extract(file_path, '[^/]*$') LIKE 'vendor-c\_shipments\_%' ESCAPE '\' THEN 12
         END AS w
  FROM drop_lines WHERE file_path LIKE '%.csv'),
c AS (
  SELECT *,
         1 + length(regexp_replace(line, '"[^"]*("|$)', '', 'g'))
           - length(replace(regexp_replace(line, '"[^"]*("|$)', '', 'g'), ',', '')) AS n,
         length(line) - length(rtrim(line, ',')) AS k,
         length(line) - length(replace(line, '"', '')) AS q
  FROM l WHERE w IS NOT NULL)
SELECT file_path, line_no,
       CASE WHEN q % 2 = 0 AND n > w THEN left(line, length(line) - least(k, n - w))
            ELSE line END AS fixed_line
FROM c
