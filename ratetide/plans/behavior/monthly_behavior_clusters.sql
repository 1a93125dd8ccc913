WITH rates AS (FROM exchange_rates),
$steps,
periods AS (SELECT *, date_trunc('month', rate_date)::DATE AS period FROM returns),
$behavior
SELECT * RENAME (period AS month_start) FROM behavior
