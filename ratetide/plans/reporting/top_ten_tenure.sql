WITH rates AS (FROM exchange_rates),
days AS (SELECT DATE '2025-04-01' + range::INT AS day FROM range(91)),
$standings,
leaders AS (
    SELECT *, day - row_number() OVER (PARTITION BY currency_symbol ORDER BY day)::INT AS stay
    FROM standings
    WHERE place <= 10
)
SELECT currency_symbol, min(day) AS entered_on, max(day) AS last_on, count(*) AS days_in_top,
       min(place) AS best_rank
FROM leaders
GROUP BY currency_symbol, stay
