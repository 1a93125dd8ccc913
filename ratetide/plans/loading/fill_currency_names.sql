WITH records AS (FROM rate_feed),
$records,
first_names AS (
    SELECT DISTINCT ON (currency) currency AS symbol, name, row_id
    FROM present
    WHERE length(name) <= 255
    ORDER BY row_id
)
SELECT currency_symbol, coalesce(currency_name, name) AS currency_name, row_id AS source_row_id
FROM currency LEFT JOIN first_names ON symbol = currency_symbol AND currency.currency_name IS NULL
