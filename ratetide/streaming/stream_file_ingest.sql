WITH files AS (FROM raw_files),
$file_lines,
$records,
counted AS (
    SELECT file_id, if(malformed, 'malformed', 'record') AS kind FROM file_lines
    UNION ALL
    SELECT file_id, 'loadable' FROM loadable
    UNION ALL
    SELECT min(file_id), 'rate'
    FROM loadable ANTI JOIN exchange_rates USING (currency_symbol, rate_date)
    GROUP BY currency_symbol, rate_date
    UNION ALL
    SELECT min(file_id), 'currency'
    FROM naming ANTI JOIN currency USING (currency_symbol)
    GROUP BY currency_symbol
)
SELECT file_id, file_id IN (SELECT file_id FROM headers) AS is_rate_file,
       count(*) FILTER (kind = 'malformed') AS malformed_lines,
       count(*) FILTER (kind = 'record') AS records,
       count(*) FILTER (kind = 'loadable') AS loadable_records,
       count(*) FILTER (kind = 'rate') AS inserted_rates,
       count(*) FILTER (kind = 'currency') AS inserted_currencies
FROM files LEFT JOIN counted USING (file_id)
GROUP BY file_id
