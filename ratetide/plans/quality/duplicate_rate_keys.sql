WITH records AS (FROM rate_feed),
$records
SELECT currency_symbol, rate_date, count(*) AS row_count, count(DISTINCT rate) AS distinct_rates,
       min(rate) AS min_rate, max(rate) AS max_rate, arg_min(rate, row_id) AS first_rate
FROM loadable
GROUP BY ALL
HAVING count(*) > 1
