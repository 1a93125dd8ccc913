WITH $quotes,
rates AS (FROM loaded),
$steps,
periods AS (SELECT *, 'ever' AS period FROM returns),
$behavior
SELECT * EXCLUDE (period) FROM behavior
