WITH files AS (FROM raw_files),
$file_lines
SELECT * EXCLUDE (kept) FROM file_lines
