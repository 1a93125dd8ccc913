WITH records AS (FROM rate_feed),
$records,
spellings AS (
    SELECT currency_symbol, name, count(*) AS row_count, min(row_id) AS first_row_id
    FROM present
    WHERE currency_symbol IS NOT NULL AND name IS NOT NULL
    GROUP BY ALL
)
SELECT currency_symbol, name AS currency_name, row_count, first_row_id,
       name IS NOT DISTINCT FROM currency.currency_name AS is_stored
FROM spellings LEFT JOIN currency USING (currency_symbol)
QUALIFY count(*) OVER (PARTITION BY currency_symbol) > 1
