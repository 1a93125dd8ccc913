WITH rates AS (FROM exchange_rates),
$steps,
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY currency_symbol, exchange_rate ORDER BY n) AS run
    FROM steps
)
SELECT currency_symbol, min(rate_date) AS start_date, max(rate_date) AS end_date,
       count(*) AS row_count, exchange_rate, bool_or(is_last) AS is_open
FROM runs
GROUP BY currency_symbol, exchange_rate, run
HAVING count(*) >= 5
