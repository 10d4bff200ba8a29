-- Files and bytes per zone, NULL zone included.
SELECT zone, count(*) AS n_files, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes
FROM file_listing GROUP BY zone
