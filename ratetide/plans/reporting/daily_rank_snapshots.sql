WITH rates AS (FROM exchange_rates),
days AS (SELECT DATE '2025-06-01' + range::INT AS day FROM range(30)),
$standings
SELECT day AS report_date, currency_symbol, mean_gain AS avg_cons_perc_change,
       place AS avg_cons_perc_change_rank
FROM standings
