WITH records AS (FROM rate_feed),
$records
SELECT currency_symbol, count(*) AS loadable_rows,
       count(*) FILTER (rate <> delivered) AS rounded_rows,
       count(*) FILTER (rate <> delivered AND rate = 0) AS zeroed_rows,
       max(abs((rate - delivered) / nullif(delivered, 0))) AS max_relative_error
FROM loadable
GROUP BY ALL
HAVING rounded_rows > 0
