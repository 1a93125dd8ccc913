WITH rates AS (FROM exchange_rates),
$steps,
periods AS (SELECT *, 'ever' AS period FROM returns),
$behavior
SELECT * EXCLUDE (period, return_count) FROM behavior
