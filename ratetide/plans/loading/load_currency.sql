WITH records AS (FROM rate_feed),
$records
SELECT *, NULL::BIGINT AS source_row_id FROM currency
UNION ALL (
    SELECT DISTINCT ON (currency_symbol) currency_symbol, name, row_id
    FROM naming ANTI JOIN currency USING (currency_symbol)
    ORDER BY row_id
)
