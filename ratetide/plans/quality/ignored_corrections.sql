WITH records AS (FROM rate_feed),
$records
SELECT row_id, currency_symbol, rate_date,
       stored.exchange_rate AS stored_rate, rate AS delivered_rate,
       (rate::DECIMAL(19, 6) - stored_rate) / nullif(stored_rate, 0) * 100 AS pct_difference
FROM loadable JOIN exchange_rates stored USING (currency_symbol, rate_date)
WHERE rate <> stored.exchange_rate
