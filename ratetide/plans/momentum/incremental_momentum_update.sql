WITH rates AS (FROM exchange_rates),
$steps,
$streaks
SELECT currency_symbol, rate_date AS last_date, exchange_rate AS last_rate,
       coalesce(streak_length - 1, 0) AS open_rises, coalesce(streak_count, 0) AS streak_count,
       avg_cons_pos_days, avg_cons_perc_change
FROM steps
LEFT JOIN (FROM streaks WHERE is_open) USING (currency_symbol)
LEFT JOIN momentum USING (currency_symbol)
WHERE is_last
