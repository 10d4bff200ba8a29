-- Incoming files in YYYY/MM/DD folders from 2024-03-25 to 2024-03-31, plus undated ones.
WITH f AS (
  SELECT path,
         CASE WHEN regexp_full_match(path, 'incoming/\d{4}/\d{2}/\d{2}/[^/]+')
              THEN try_cast(replace(regexp_extract(path, '^incoming/(\d{4}/\d{2}/\d{2})/', 1), '/', '-')
                            AS DATE) END AS drop_date,
         regexp_full_match(path, 'incoming/[^/]+') AS direct
  FROM file_listing
  WHERE starts_with(path, 'incoming/') AND NOT ends_with(path, '.tmp'))
SELECT path, drop_date FROM f
WHERE direct OR drop_date BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
