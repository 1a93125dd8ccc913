WITH files AS (FROM raw_files),
$file_lines,
$records,
rates AS (
    FROM exchange_rates
    UNION ALL (
        SELECT DISTINCT ON (currency_symbol, rate_date) currency_symbol, rate_date, rate
        FROM loadable ANTI JOIN exchange_rates USING (currency_symbol, rate_date)
        ORDER BY file_id, line_no
    )
),
report_day AS (SELECT DATE '2025-07-31' AS report_date),
$report
SELECT currency_symbol, rate_rows, eve.place AS yesterday_rank,
       avg_cons_perc_change_rank AS report_rank
FROM (SELECT currency_symbol, count(*) AS rate_rows FROM rates GROUP BY 1)
LEFT JOIN (FROM standings WHERE isfinite(day)) eve USING (currency_symbol)
LEFT JOIN report USING (currency_symbol)
