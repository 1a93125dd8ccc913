WITH files AS (FROM raw_files),
$file_lines
SELECT file_id, file_name,
       array_to_string([name FOR name IN ['currency', 'currency_name', 'exchange_rate', 'date']
                        IF NOT list_contains(coalesce(fields, []), name)], ',') AS missing_columns
FROM files LEFT JOIN (FROM split WHERE line_no = 1 AND NOT open_quote) USING (file_id)
WHERE file_name LIKE '%.csv' AND file_id NOT IN (SELECT file_id FROM headers)
