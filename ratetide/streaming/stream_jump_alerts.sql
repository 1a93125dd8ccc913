WITH $quotes,
rates AS (FROM exchange_rates),
$steps,
periods AS (SELECT *, 'ever' AS period FROM returns),
$behavior,
moves AS (
    SELECT quote_id, currency_symbol, exchange_rate,
           lag(exchange_rate) OVER (PARTITION BY currency_symbol, rate_date ORDER BY quote_id)
               AS prev_rate,
           exchange_rate::DECIMAL(19, 6) - prev_rate AS step
    FROM quotes
)
SELECT quote_id, currency_symbol, exchange_rate, prev_rate, step / prev_rate * 100 AS pct_change,
       avg_daily_volatility
FROM moves JOIN behavior USING (currency_symbol)
WHERE prev_rate <> 0 AND abs(step) * 100 > 2 * avg_daily_volatility::DECIMAL(20, 5) * abs(prev_rate)
