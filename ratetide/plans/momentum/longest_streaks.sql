WITH rates AS (FROM exchange_rates),
$steps,
$streaks
SELECT currency_symbol, start_date, end_date, currency_name, streak_length, perc_change,
       rank() OVER (ORDER BY streak_length DESC) AS length_rank
FROM streaks LEFT JOIN currency USING (currency_symbol)
QUALIFY length_rank <= 100
