WITH rates AS (FROM exchange_rates),
report_day AS (SELECT DATE '2025-06-30' AS report_date),
$report
FROM report
