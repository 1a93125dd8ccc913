SELECT currency_symbol, currency_name, count(rate_date) AS rate_rows,
       count(*) FILTER (rate_date > DATE '2025-06-30') AS future_rows,
       min(rate_date) AS first_date, max(rate_date) AS last_date,
       arg_max(exchange_rate, rate_date) FILTER (rate_date <= DATE '2025-06-30') AS latest_rate,
       DATE '2025-06-30' - max(rate_date) FILTER (rate_date <= DATE '2025-06-30') AS days_stale
FROM currency LEFT JOIN exchange_rates USING (currency_symbol)
GROUP BY ALL
