WITH rates AS (FROM exchange_rates),
$steps,
periods AS (SELECT *, 'ever' AS period FROM returns),
$behavior
SELECT dip.currency_symbol, count(*) AS dips, count(*) FILTER (later.pct_change > 0) AS rebounds,
       avg(dip.pct_change) AS avg_dip, avg(later.pct_change) AS avg_next_return
FROM returns dip
JOIN returns later ON later.currency_symbol = dip.currency_symbol AND later.n = dip.n + 1
JOIN behavior ON behavior.currency_symbol = dip.currency_symbol
WHERE dip.pct_change < 0 AND volatility_cluster = 'Volatile' AND trend_cluster = 'Trending Up'
GROUP BY ALL
