WITH rates AS (FROM exchange_rates WHERE rate_date <= DATE '2025-06-30'),
$steps,
$streaks
SELECT currency_symbol, start_date, end_date AS last_date, streak_length, perc_change,
       longest_before, coalesce(streak_length > longest_before, true) AS is_record
FROM streaks
LEFT JOIN (
    SELECT currency_symbol, max(streak_length) AS longest_before
    FROM streaks
    WHERE NOT is_open
    GROUP BY ALL
) USING (currency_symbol)
WHERE is_open
