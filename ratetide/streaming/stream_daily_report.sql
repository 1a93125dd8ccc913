WITH $quotes,
rates AS (FROM loaded),
report_day AS (SELECT max(rate_date) AS report_date FROM rates),
$report
FROM report
