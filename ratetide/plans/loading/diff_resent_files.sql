WITH files AS (FROM raw_files),
$file_lines,
$records,
rates AS (
    SELECT DISTINCT ON (file_id, currency_symbol, rate_date)
           file_id, currency_symbol, rate_date, rate
    FROM loadable
    ORDER BY line_no
),
pairs AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY file_name ORDER BY file_id) AS previous_file_id
    FROM files
    QUALIFY previous_file_id IS NOT NULL
),
earlier AS (
    SELECT pairs.*, currency_symbol, rate_date, rate AS old_rate
    FROM pairs JOIN rates ON rates.file_id = previous_file_id
),
later AS (SELECT * EXCLUDE (rate), rate AS new_rate FROM pairs JOIN rates USING (file_id))
SELECT file_id, currency_symbol, rate_date, previous_file_id, old_rate, new_rate,
       CASE WHEN old_rate IS NULL THEN 'added'
            WHEN new_rate IS NULL THEN 'withdrawn'
            ELSE 'changed' END AS change_kind
FROM earlier FULL JOIN later USING (file_id, previous_file_id, currency_symbol, rate_date)
WHERE old_rate IS DISTINCT FROM new_rate
