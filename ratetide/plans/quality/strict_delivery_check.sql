WITH records AS (FROM rate_feed),
$records
SELECT delivery_id, count(*) AS row_count,
       count(*) FILTER (reason IN ('long_symbol', 'long_name')) AS bad_currency_rows,
       count(*) FILTER (reason IN ('bad_rate', 'rate_overflow', 'bad_date')) AS bad_rate_rows,
       CASE WHEN bad_currency_rows > 0 THEN 'fails_at_currency'
            WHEN bad_rate_rows > 0 THEN 'fails_at_rates'
            ELSE 'accepted' END AS verdict,
       min(row_id) FILTER (reason NOT IN ('no_currency', 'no_rate')) AS first_bad_row_id
FROM checked
GROUP BY delivery_id
