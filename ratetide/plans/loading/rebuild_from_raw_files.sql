WITH files AS (SELECT DISTINCT ON (file_name) * FROM raw_files ORDER BY file_id DESC),
$file_lines,
$records,
names AS (SELECT DISTINCT ON (currency_symbol) * FROM naming ORDER BY file_id, line_no),
rates AS (SELECT DISTINCT ON (currency_symbol, rate_date) * FROM loadable ORDER BY file_id, line_no)
SELECT currency_symbol, rates.rate_date, rates.rate AS exchange_rate, names.name AS currency_name,
       rates.file_id
FROM rates JOIN names USING (currency_symbol)
