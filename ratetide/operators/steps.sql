-- From rates: each row against the one before it.
steps AS (
    SELECT currency_symbol, rate_date, exchange_rate,
           row_number() OVER days AS n,
           lead(rate_date) OVER days IS NULL AS is_last,
           lag(rate_date) OVER days AS prev_date,
           lag(exchange_rate) OVER days AS prev_rate,
           (exchange_rate::DECIMAL(19, 6) - prev_rate) / nullif(prev_rate, 0) * 100 AS pct_change
    FROM rates
    WINDOW days AS (PARTITION BY currency_symbol ORDER BY rate_date)
),
returns AS (FROM steps WHERE pct_change IS NOT NULL)
