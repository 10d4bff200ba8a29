-- Every line with the load date and its file's base name.
SELECT file_path, line_no, DATE '2024-03-31' AS _load_date,
       regexp_extract(file_path, '[^/]*$') AS _source_file
FROM drop_lines
