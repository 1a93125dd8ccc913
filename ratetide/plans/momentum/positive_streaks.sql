WITH rates AS (FROM exchange_rates),
$steps,
$streaks
SELECT currency_symbol, start_date, end_date, streak_group, streak_length, start_rate, end_rate,
       perc_change
FROM streaks
