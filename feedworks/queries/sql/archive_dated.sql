-- Archive names of the incoming inputs for a run at 2024-03-31 02:05:00.
WITH p AS (
  SELECT DISTINCT file_path FROM (
    SELECT file_path FROM drop_lines UNION ALL SELECT file_path FROM json_drops)
  WHERE starts_with(file_path, 'incoming/')),
b AS (SELECT file_path, regexp_extract(file_path, '[^/]*$') AS name FROM p)
SELECT file_path AS source_path,
       'archive/2024/03/31/' ||
       CASE WHEN contains(name, '.')
            THEN regexp_extract(name, '^(.*)\.[^.]*$', 1) || '_20240331_020500.'
                 || regexp_extract(name, '\.([^.]*)$', 1)
            ELSE name || '_20240331_020500' END AS archive_path
FROM b
