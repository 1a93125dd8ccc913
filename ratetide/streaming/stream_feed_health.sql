WITH sent AS (SELECT *, count(*) AS times FROM incoming_rates GROUP BY ALL)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS quotes,
       sum(times - 1)::BIGINT AS copies,
       count(*) FILTER (currency_symbol IS NULL OR quoted_at IS NULL OR exchange_rate IS NULL)
           AS incomplete,
       count(currency_symbol) FILTER (currency_symbol NOT IN (SELECT currency_symbol FROM currency))
           AS unknown_symbol,
       count(*) FILTER (received_at > quoted_at + INTERVAL 48 HOURS) AS late,
       count(*) FILTER (received_at < quoted_at) AS early
FROM sent
GROUP BY hour_start
