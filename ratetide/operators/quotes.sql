-- From the input tables: the complete quotes once each, and the rates that a load adds from them.
quotes AS (
    SELECT DISTINCT *, quoted_at::DATE AS rate_date
    FROM incoming_rates
    WHERE currency_symbol IS NOT NULL AND quoted_at IS NOT NULL AND exchange_rate IS NOT NULL
),
absent_days AS (
    SELECT DISTINCT ON (currency_symbol, rate_date)
           currency_symbol, rate_date, exchange_rate, quote_id
    FROM quotes ANTI JOIN exchange_rates USING (currency_symbol, rate_date)
    ORDER BY quote_id
),
added AS (FROM absent_days SEMI JOIN currency USING (currency_symbol)),
loaded AS (FROM exchange_rates UNION ALL SELECT * EXCLUDE (quote_id) FROM added)
