WITH rates AS (FROM exchange_rates),
$steps,
$streaks
SELECT currency_symbol, rate_date, exchange_rate, prev_rate, 'return' AS problem
FROM steps
WHERE prev_rate = 0
UNION ALL
SELECT currency_symbol, start_date, start_rate, base_rate, 'streak'
FROM streaks
WHERE start_rate = 0
