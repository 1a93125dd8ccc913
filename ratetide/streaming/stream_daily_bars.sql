WITH $quotes
SELECT currency_symbol, rate_date, first(exchange_rate ORDER BY quoted_at, quote_id) AS open_rate,
       last(exchange_rate ORDER BY quoted_at, quote_id) AS close_rate,
       min(exchange_rate) AS low_rate, max(exchange_rate) AS high_rate, count(*) AS quotes
FROM quotes
WHERE received_at <= quoted_at + INTERVAL 48 HOURS
GROUP BY ALL
