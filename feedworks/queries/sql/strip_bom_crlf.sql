-- Raw lines without one trailing CR, and without a leading BOM on line 1.
SELECT file_path, line_no,
       CASE WHEN line_no = 1
            THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
            ELSE regexp_replace(line, '\r$', '') END AS clean_line
FROM drop_lines
