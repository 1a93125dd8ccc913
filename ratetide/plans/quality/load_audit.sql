WITH records AS (FROM rate_feed),
$records,
classed AS (
    SELECT delivery_id,
           CASE WHEN reason IS NOT NULL THEN 'unloadable'
                WHEN stored.exchange_rate IS NOT NULL THEN 'stored'
                WHEN row_id > min(row_id) OVER (PARTITION BY reason, currency_symbol, rate_date)
                    THEN 'repeated'
                ELSE 'inserted' END AS class
    FROM checked LEFT JOIN exchange_rates stored USING (currency_symbol, rate_date)
)
SELECT delivery_id, count(*) AS rows_read,
       count(*) FILTER (class = 'unloadable') AS rows_unloadable,
       count(*) FILTER (class = 'stored') AS rows_already_stored,
       count(*) FILTER (class = 'repeated') AS rows_repeated,
       count(*) FILTER (class = 'inserted') AS rows_inserted
FROM classed
GROUP BY ALL
