WITH $quotes,
winners AS (
    SELECT DISTINCT ON (currency_symbol, rate_date)
           currency_symbol, rate_date, exchange_rate AS quoted
    FROM quotes SEMI JOIN currency USING (currency_symbol)
    ORDER BY quoted_at DESC, quote_id DESC
)
SELECT currency_symbol, rate_date, coalesce(quoted, stored.exchange_rate) AS exchange_rate,
       stored.exchange_rate AS old_rate,
       CASE WHEN old_rate IS NULL THEN 'inserted'
            WHEN quoted <> old_rate THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM exchange_rates stored FULL JOIN winners USING (currency_symbol, rate_date)
