-- Per waiting file: lines, data rows, listed size and the empty flag.
WITH d AS (SELECT file_path AS path, count(*) AS n_lines FROM drop_lines GROUP BY file_path),
l AS (SELECT path, size_bytes FROM file_listing
      WHERE starts_with(path, 'incoming/') AND (ends_with(path, '.csv') OR ends_with(path, '.txt'))),
a AS (SELECT coalesce(d.path, l.path) AS path, coalesce(d.n_lines, 0) AS n_lines, l.size_bytes
      FROM d FULL OUTER JOIN l ON d.path = l.path),
r AS (SELECT path, n_lines,
             CASE WHEN ends_with(path, '.csv') AND n_lines > 0 THEN n_lines - 1 ELSE n_lines END
               AS n_data_rows, size_bytes FROM a)
SELECT path, n_lines, n_data_rows, size_bytes,
       coalesce(size_bytes = 0, false) OR n_data_rows = 0 AS empty
FROM r
