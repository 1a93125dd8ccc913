WITH of_currency AS (
    SELECT count(*) - count(currency_symbol) AS symbol_not_null,
           count(*) FILTER (length(currency_symbol) > 3) AS symbol_length,
           count(*) - count(DISTINCT [currency_symbol]) AS primary_key,
           count(*) FILTER (length(currency_name) > 255) AS name_length
    FROM currency
),
of_rates AS (
    SELECT count(*) - count(currency_symbol) AS symbol_not_null,
           count(*) FILTER (length(currency_symbol) > 3) AS symbol_length,
           count(*) - count(DISTINCT (currency_symbol, rate_date)) AS primary_key,
           count(*) - count(rate_date) AS date_not_null,
           count(*) - count(exchange_rate) AS rate_not_null,
           (SELECT count(currency_symbol)
            FROM exchange_rates ANTI JOIN currency USING (currency_symbol)) AS foreign_key
    FROM exchange_rates
)
SELECT 'currency' AS table_name, *
FROM (UNPIVOT of_currency ON COLUMNS(*) INTO NAME check_name VALUE violations)
UNION ALL
SELECT 'exchange_rates', *
FROM (UNPIVOT of_rates ON COLUMNS(*) INTO NAME check_name VALUE violations)
