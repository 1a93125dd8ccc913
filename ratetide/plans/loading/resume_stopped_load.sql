WITH records AS (FROM rate_feed),
$records,
names AS (
    SELECT DISTINCT ON (currency_symbol) currency_symbol, currency_name
    FROM (SELECT *, NULL AS row_id FROM currency
          UNION ALL SELECT currency_symbol, name, row_id FROM naming)
    ORDER BY row_id NULLS FIRST
),
rates AS (
    SELECT DISTINCT ON (currency_symbol, rate_date) *
    FROM (SELECT *, NULL AS row_id FROM exchange_rates
          UNION ALL SELECT currency_symbol, rate_date, rate, row_id FROM loadable)
    ORDER BY row_id NULLS FIRST
)
SELECT currency_symbol, currency_name, count(rate_date) AS rate_rows, count(row_id) AS added_rows,
       sum(exchange_rate) AS rate_sum
FROM names LEFT JOIN rates USING (currency_symbol)
GROUP BY ALL
