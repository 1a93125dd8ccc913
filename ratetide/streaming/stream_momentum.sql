WITH $quotes,
rates AS (FROM loaded),
$steps,
$streaks
SELECT currency_symbol, rate_date AS last_date, streak_count,
       avg_cons_pos_days, avg_cons_perc_change
FROM steps JOIN momentum USING (currency_symbol)
WHERE is_last
