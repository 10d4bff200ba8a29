-- Access lines whose bracketed local date is 2024-03-15.
SELECT log_file, line_no FROM access_lines
WHERE regexp_matches(line, '^\S+ \S+ \S+ \[15/Mar/2024:\d{2}:\d{2}:\d{2} [+-]\d{4}\]')
