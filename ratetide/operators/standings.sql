-- From rates and days: the ranking as of each day, every one worked out from the whole history.
history AS (
    SELECT day, currency_symbol, exchange_rate, row_number() OVER known AS n,
           exchange_rate > lag(exchange_rate) OVER known AS rose
    FROM days JOIN rates ON rate_date <= day
    WINDOW known AS (PARTITION BY day, currency_symbol ORDER BY rate_date)
),
gains AS (
    SELECT day, currency_symbol, arg_min(exchange_rate, n) AS low,
           (arg_max(exchange_rate, n)::DECIMAL(19, 6) - low) / nullif(low, 0) * 100 AS gain
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY day, currency_symbol ORDER BY n) AS run
        FROM history
        WHERE rose
    )
    GROUP BY day, currency_symbol, run
),
standings AS (
    SELECT day, currency_symbol, round(avg(gain)::DECIMAL(38, 12), 4)::DOUBLE AS mean_gain,
           rank() OVER (PARTITION BY day ORDER BY mean_gain DESC) AS place
    FROM gains
    WHERE gain IS NOT NULL
    GROUP BY day, currency_symbol
)
