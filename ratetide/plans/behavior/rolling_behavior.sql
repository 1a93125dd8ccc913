WITH rates AS (FROM exchange_rates),
$steps
SELECT currency_symbol, rate_date, count(*) OVER recent AS return_count,
       avg(abs(pct_change)) OVER recent AS volatility_30d,
       avg((pct_change > 0)::INT) OVER recent AS trend_strength_30d
FROM returns
WINDOW recent AS (PARTITION BY currency_symbol ORDER BY rate_date RANGE INTERVAL 29 DAYS PRECEDING)
