WITH rates AS (FROM exchange_rates),
$steps,
skipped AS (SELECT *, prev_date + unnest(range(1, rate_date - prev_date))::INT AS day FROM steps)
SELECT currency_symbol, prev_date AS before_date, rate_date AS after_date, count(*) AS missing_days,
       count(*) FILTER (isodow(day) <= 5) AS missing_weekdays,
       exchange_rate > prev_rate AS counts_as_rise
FROM skipped
GROUP BY ALL
HAVING missing_weekdays > 0
