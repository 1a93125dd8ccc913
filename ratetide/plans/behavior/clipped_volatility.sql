WITH RECURSIVE rates AS (FROM exchange_rates),
$steps,
passes AS (
    SELECT currency_symbol, 0 AS pass, count(*) AS kept, avg(abs(pct_change)) AS mean
    FROM returns
    GROUP BY currency_symbol
    UNION ALL
    SELECT currency_symbol, pass + 1, count(*), avg(abs(pct_change))
    FROM passes JOIN returns USING (currency_symbol)
    WHERE abs(pct_change) <= 5 * mean * (1 + 1e-14)
    GROUP BY currency_symbol, pass, kept
    HAVING count(*) < kept
)
SELECT currency_symbol, max(kept) AS return_count, arg_min(mean, pass) AS raw_volatility,
       max(pass) AS rounds, max(kept) - min(kept) AS dropped_returns,
       arg_max(mean, pass) AS clipped_volatility
FROM passes
GROUP BY ALL
