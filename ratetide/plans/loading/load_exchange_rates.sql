WITH records AS (FROM rate_feed),
$records
SELECT *, NULL::BIGINT AS source_row_id FROM exchange_rates
UNION ALL (
    SELECT DISTINCT ON (currency_symbol, rate_date) currency_symbol, rate_date, rate, row_id
    FROM loadable ANTI JOIN exchange_rates USING (currency_symbol, rate_date)
    ORDER BY row_id
)
