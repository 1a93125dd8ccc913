WITH rates AS (FROM exchange_rates),
$steps
SELECT currency_symbol, rate_date, exchange_rate, prev_rate,
       coalesce(exchange_rate > prev_rate, false)::INT AS is_increase,
       (n - sum(is_increase) OVER (PARTITION BY currency_symbol ORDER BY n))::BIGINT AS streak_group
FROM steps
