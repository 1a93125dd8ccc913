WITH rates AS (FROM exchange_rates),
report_day AS (SELECT DATE '2025-06-30' AS report_date),
$report
SELECT row_number() OVER (ORDER BY avg_cons_perc_change_rank, currency_symbol) AS line_no, *
FROM report
