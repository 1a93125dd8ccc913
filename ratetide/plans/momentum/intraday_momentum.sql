WITH $quotes,
-- A quote's place in time stands in for the date.
rates AS (
    SELECT currency_symbol, row_number() OVER (ORDER BY quoted_at, quote_id) AS rate_date,
           exchange_rate
    FROM quotes
),
$steps,
$streaks
SELECT currency_symbol,
       (SELECT count(*) FROM rates WHERE currency_symbol = momentum.currency_symbol) AS quotes,
       streak_count,
       (SELECT max(streak_length) FROM streaks
        WHERE currency_symbol = momentum.currency_symbol AND start_rate <> 0) AS longest_streak,
       avg_cons_pos_days AS avg_streak_length, avg_cons_perc_change AS avg_streak_change
FROM momentum
