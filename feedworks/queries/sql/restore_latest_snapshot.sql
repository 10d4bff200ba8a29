-- The 20 newest snapshots of each kind, ranked, with the newest full one chosen.
WITH s AS (
  SELECT regexp_extract(regexp_extract(path, '[^/]*$'), '^(full|incremental)_', 1) AS kind,
         path, modified_at, size_bytes
  FROM file_listing WHERE zone = 'snapshots'),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY kind ORDER BY modified_at DESC, path) AS INTEGER) AS rank
      FROM s WHERE kind <> '')
SELECT kind, path, modified_at, size_bytes, rank, kind = 'full' AND rank = 1 AS chosen
FROM r WHERE rank <= 20
