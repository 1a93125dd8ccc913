WITH $quotes,
late AS (
    SELECT currency_symbol, rate_date, exchange_rate
    FROM absent_days SEMI JOIN exchange_rates USING (currency_symbol)
    WHERE rate_date <= DATE '2025-06-30'
),
as_stored AS (
    WITH rates AS (FROM exchange_rates),
    $steps,
    $streaks
    SELECT currency_symbol, avg_cons_perc_change AS old_change FROM momentum
),
restated AS (
    WITH rates AS (FROM exchange_rates UNION ALL FROM late),
    $steps,
    $streaks
    SELECT currency_symbol, avg_cons_perc_change AS new_change FROM momentum
)
SELECT currency_symbol, count(*) AS late_rows, min(rate_date) AS restate_from,
       old_change, new_change
FROM late LEFT JOIN as_stored USING (currency_symbol) LEFT JOIN restated USING (currency_symbol)
GROUP BY ALL
